"""Report datasets: narratives, company histories, the top-company list, factsheets, work lists.

Reports cover every company in one job (histories, factsheets and HTML
documents are built with grouped aggregations), instead of one query per company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope import vocab
from ledgerscope.functions.columns import EY, ENTITY, round_half_away
from ledgerscope.operators.documents import mentions_backlog
from ledgerscope.operators.keyed import first_by_key, latest_by_key
from ledgerscope.operators.scoring import ranked_top


def earning_power_narrative(power: DataFrame) -> DataFrame:
    """Rounded long-run statistics, verdict bands and a one-line sentence per entity."""
    capex = F.col("avg_capex_intensity")
    std = F.col("std_roe")
    fcf = F.col("avg_fcf_margin")
    capex_band = F.when(capex.isNull(), None).when(capex < 0.08, "low").when(capex < 0.15, "moderate").otherwise("high")
    roe_band = F.when(std.isNull(), None).when(std < 0.05, "very stable").when(std < 0.10, "stable").otherwise("volatile")
    fcf_band = F.when(fcf.isNull(), None).when(fcf > 0.1, "strong").otherwise("limited")
    out = power.select(
        *ENTITY,
        F.concat(F.col("start_year").cast("string"), F.lit("~"), F.col("end_year").cast("string")).alias("period"),
        round_half_away(F.col("avg_owner_earnings"), 0).alias("avg_owner_earnings"),
        round_half_away(F.col("avg_fcf"), 0).alias("avg_fcf"),
        round_half_away(F.col("positive_owner_ratio"), 2).alias("positive_owner_ratio"),
        round_half_away(fcf, 3).alias("avg_fcf_margin"),
        round_half_away(capex, 3).alias("avg_capex_intensity"),
        round_half_away(std, 3).alias("std_roe"),
        capex_band.alias("capex_band"),
        roe_band.alias("roe_band"),
        fcf_band.alias("fcf_band"),
    )
    sentence = F.format_string(
        "Over %s the company kept positive owner earnings in %s of its years, with %s free cash flow "
        "(average margin %s), %s capital intensity (%s of revenue) and %s returns on equity (standard deviation %s).",
        F.col("period"),
        F.concat(F.format_number(F.col("positive_owner_ratio") * 100, 0), F.lit("%")),
        F.col("fcf_band"),
        F.format_number(F.col("avg_fcf_margin"), 3),
        F.col("capex_band"),
        F.format_number(F.col("avg_capex_intensity"), 3),
        F.col("roe_band"),
        F.format_number(F.col("std_roe"), 3),
    )
    complete = F.col("capex_band").isNotNull() & F.col("roe_band").isNotNull() & F.col("fcf_band").isNotNull()
    return out.withColumn("sentence", F.when(complete, sentence))


def company_history(yearly: DataFrame, marts: DataFrame, cash: DataFrame, years: int = 10, min_years: int = 5,
                    corp_code: str | None = None, corp_name: str | None = None, fs_div: str | None = None,
                    companies: DataFrame | None = None) -> DataFrame:
    """Each entity's latest ``years`` score rows with key ratios; entities keeping fewer than ``min_years`` dropped.

    Optional filters pick one company by code, or by exact name (needs
    ``companies``), and one basis; without them every entity is covered.
    """
    if corp_code is not None:
        yearly = yearly.filter(F.col("corp_code") == corp_code)
    if corp_name is not None:
        named = companies.filter(F.col("corp_name") == corp_name).select("corp_code")
        yearly = yearly.join(named, "corp_code", "left_semi")
    if fs_div is not None:
        yearly = yearly.filter(F.col("fs_div") == fs_div)
    j = (
        yearly.select(*EY, "total_score", "buffett_total_score", "combined_score")
        .join(marts.select(*EY, "roe", "opm"), EY, "left")
        .join(cash.select(*EY, "owner_earnings", "fcf_margin"), EY, "left")
    )
    w = Window.partitionBy(*ENTITY).orderBy(F.col("bsns_year").desc())
    kept = j.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= years)
    counted = kept.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*ENTITY)))
    return counted.filter(F.col("_n") >= min_years).select(
        *EY, "total_score", "buffett_total_score", "combined_score", "roe", "opm", "owner_earnings", "fcf_margin"
    )


def annual_filings(filings: DataFrame) -> DataFrame:
    """Filings whose title names the annual business report."""
    return filings.filter(F.col("report_nm").contains(vocab.ANNUAL_REPORT_TITLE))


def newest_annual_filing(filings: DataFrame) -> DataFrame:
    """Per company, the newest annual filing by (rcept_dt, rcept_no)."""
    annual = annual_filings(filings).select("corp_code", "rcept_no", "rcept_dt")
    return latest_by_key(annual, ["corp_code"], ["rcept_dt", "rcept_no"]).select("corp_code", "rcept_no")


def top_companies(
    latest: DataFrame,
    companies: DataFrame,
    filings: DataFrame,
    summaries: DataFrame,
    factors: DataFrame,
    backlog: DataFrame,
    k: int = 20,
) -> DataFrame:
    """Top ``k`` companies by latest combined score, consolidated basis preferred, with attachments."""
    one = first_by_key(latest.select("corp_code", "fs_div", "year", "combined_score"), ["corp_code"], ["fs_div"])
    top = ranked_top(one, [F.col("combined_score").desc(), "corp_code"], k)
    summary = latest_by_key(summaries.select("rcept_no", "summary_json", "produced_at"), ["rcept_no"],
                            ["produced_at", "summary_json"]).select("rcept_no", "summary_json")
    j = (
        top.join(companies.select("corp_code", "corp_name"), "corp_code", "left")
        .join(newest_annual_filing(filings), "corp_code", "left")
        .join(summary, "rcept_no", "left")
        .join(factors.select("corp_code", F.col("bsns_year").alias("year"), "correction_factor"), ["corp_code", "year"], "left")
        .join(backlog.select("corp_code", F.col("bsns_year").alias("year"), "backlog_amt"), ["corp_code", "year"], "left")
    )
    return j.select(
        "rank", "corp_code", "fs_div", "year", "combined_score", "corp_name", "rcept_no", "summary_json",
        "correction_factor", "backlog_amt",
    )


def factsheet_series(top: DataFrame, yearly: DataFrame, marts: DataFrame, cash: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Every yearly score row of the top entities with the figures a factsheet shows."""
    rows = yearly.join(top.select(*ENTITY), ENTITY, "left_semi")
    j = (
        rows.select(*EY, "total_score", "buffett_total_score", "combined_score", "roe", "opm", "owner_earnings", "fcf_margin")
        .join(cash.select(*EY, "capex_total"), EY, "left")
        .join(marts.select(*EY, "revenue", "net_income"), EY, "left")
        .join(adjusted.select(*EY, "adj_net_income"), EY, "left")
    )
    return j.select(
        *EY, "total_score", "buffett_total_score", "combined_score", "roe", "opm", "owner_earnings", "fcf_margin",
        "capex_total", "revenue", "net_income", "adj_net_income",
    )


def html_escape(c: Column) -> Column:
    """Escape text for HTML element content and attribute values."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for a, b in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(a), F.lit(b))
    return out


def _num(c: Column, places: int, missing: str = "N/A") -> Column:
    return F.coalesce(F.format_number(c, places), F.lit(missing))


# Public viewer page of one filing at the regulator's disclosure system, by receipt number.
FILING_URL = "https://dart.fss.or.kr/dsaf001/main.do?rcpNo=%s"


def report_documents(series: DataFrame, top: DataFrame, narratives: DataFrame, mix: DataFrame,
                     filing_url: str = FILING_URL) -> DataFrame:
    """One HTML factsheet per top company, named rankNN_code_name.html.

    Holds the long-run narrative, the yearly table, latest ratios ('N/A' when
    missing), adjusted income in billions, analyst notes with the product mix,
    the order backlog in units of 100 million when positive, a unit-correction
    notice only when a factor was recorded, and a link to the filing.
    """
    row_html = F.format_string(
        "<tr><td>%s</td><td>%s</td><td>%s</td><td>%s</td><td>%s</td><td>%s</td><td>%s</td><td>%s</td></tr>",
        F.col("bsns_year").cast("string"),
        F.coalesce(F.col("total_score").cast("string"), F.lit("N/A")),
        F.coalesce(F.col("buffett_total_score").cast("string"), F.lit("N/A")),
        _num(F.col("combined_score"), 3),
        _num(F.col("roe"), 3),
        _num(F.col("opm"), 3),
        _num(F.col("owner_earnings") / 1e8, 1),
        _num(F.col("fcf_margin"), 3),
    )
    rows = series.select(
        *ENTITY, "bsns_year", row_html.alias("_tr"),
        F.struct("bsns_year", "roe", "opm", "fcf_margin", "adj_net_income").alias("_fig"),
    )
    per_entity = rows.groupBy(*ENTITY).agg(
        F.sort_array(F.collect_list(F.struct("bsns_year", "_tr"))).alias("_rows"),
        F.max_by("_fig", "bsns_year").alias("_latest"),
    )
    mix_rows = mix.select(
        "rcept_no", "pos",
        F.format_string("<li>%s: %s%%</li>", html_escape(F.coalesce(F.col("product"), F.lit(""))),
                        F.format_number(F.col("share") * 100, 1)).alias("_li"),
    ).groupBy("rcept_no").agg(F.sort_array(F.collect_list(F.struct("pos", "_li"))).alias("_mix"))
    v = F.try_parse_json("summary_json")
    summary_text = html_escape(F.coalesce(F.try_variant_get(v, "$.business_summary", "string"), F.lit("No analyst summary.")))
    point = html_escape(F.coalesce(F.try_variant_get(v, "$.investment_point", "string"), F.lit("")))
    risk = html_escape(F.coalesce(F.try_variant_get(v, "$.risk_factor", "string"), F.lit("")))
    j = (
        top.join(per_entity, ENTITY, "left")
        .join(narratives.select(*ENTITY, "sentence"), ENTITY, "left")
        .join(mix_rows, "rcept_no", "left")
    )
    table = F.array_join(F.transform(F.coalesce(F.col("_rows"), F.array()), lambda r: r["_tr"]), "")
    mix_html = F.array_join(F.transform(F.coalesce(F.col("_mix"), F.array()), lambda r: r["_li"]), "")
    backlog_html = F.when(
        F.col("backlog_amt") > 0, F.format_string("<p>Order backlog: %s (100M KRW)</p>", F.format_number(F.col("backlog_amt") / 1e8, 1))
    ).otherwise(F.lit(""))
    unit_html = F.when(
        F.col("correction_factor").isNotNull(),
        F.format_string("<p class=\"notice\">Amounts of %s were corrected by a factor of %s.</p>",
                        F.col("year").cast("string"), F.col("correction_factor").cast("string")),
    ).otherwise(F.lit(""))
    link = F.when(
        F.col("rcept_no").isNotNull(),
        F.concat(F.lit("<p><a href=\""), F.format_string(filing_url, F.col("rcept_no")), F.lit("\">Filing "),
                 F.col("rcept_no"), F.lit("</a></p>")),
    ).otherwise(F.lit(""))
    adj = F.format_number(F.coalesce(F.col("_latest.adj_net_income"), F.lit(0.0)) / 1e9, 1)
    name = F.coalesce(F.col("corp_name"), F.col("corp_code"))
    html = F.concat(
        F.lit("<html><head><meta charset=\"utf-8\"><title>"), html_escape(name), F.lit("</title></head><body>"),
        F.format_string("<h1>#%d %s (%s, %s)</h1>", F.col("rank"), html_escape(name), F.col("corp_code"), F.col("fs_div")),
        F.format_string("<p>Combined score %s in %s.</p>", F.format_number(F.col("combined_score"), 3), F.col("year").cast("string")),
        F.format_string("<p>%s</p>", html_escape(F.coalesce(F.col("sentence"), F.lit("Not enough history for a long-run verdict.")))),
        F.lit("<table><tr><th>Year</th><th>Quality</th><th>Owner</th><th>Combined</th><th>ROE</th><th>OPM</th>"
              "<th>Owner earnings (100M)</th><th>FCF margin</th></tr>"),
        table,
        F.lit("</table>"),
        F.format_string("<p>Latest ROE %s, OPM %s, FCF margin %s, adjusted net income %s bn.</p>",
                        _num(F.col("_latest.roe"), 3), _num(F.col("_latest.opm"), 3), _num(F.col("_latest.fcf_margin"), 3), adj),
        F.format_string("<h2>Analyst notes</h2><p>%s</p><p>%s</p><p>%s</p><ul>%s</ul>", summary_text, point, risk, mix_html),
        backlog_html, unit_html, link,
        F.lit("</body></html>"),
    )
    safe_name = F.regexp_replace(F.regexp_replace(name, r"\s+", "_"), r"[^\p{L}\p{N}_\-]", "")
    file_name = F.format_string("rank%02d_%s_%s.html", F.col("rank"), F.col("corp_code"), safe_name)
    return j.select("rank", "corp_code", "fs_div", file_name.alias("file_name"), html.alias("html"))


def company_best_score(latest: DataFrame) -> DataFrame:
    """Each company's maximum combined score in the latest year."""
    return latest.groupBy("corp_code").agg(F.max("combined_score").alias("combined_score"))


def pending_documents(latest: DataFrame, filings: DataFrame, status: DataFrame, top: int = 50, k: int = 100) -> DataFrame:
    """Newest annual filings of the top-scoring companies whose documents are not downloaded (DONE)."""
    best = ranked_top(company_best_score(latest), [F.col("combined_score").desc(), "corp_code"], top)
    rows = (
        annual_filings(filings)
        .join(best.select("corp_code"), "corp_code", "left_semi")
        .join(status.filter(F.col("status") == "DONE").select("rcept_no"), "rcept_no", "left_anti")
        .select("rcept_no", "corp_code", "rcept_dt")
    )
    return rows.orderBy(F.col("rcept_dt").desc(), F.col("rcept_no").desc()).limit(k)


def summary_candidates(latest: DataFrame, companies: DataFrame, filings: DataFrame, sections: DataFrame,
                       summaries: DataFrame, k: int = 20) -> DataFrame:
    """Annual filings of scored companies with extracted text and no analyst summary, best score first."""
    best = company_best_score(latest)
    rows = (
        annual_filings(filings).select("rcept_no", "corp_code").dropDuplicates(["rcept_no"])
        .join(sections.select("rcept_no"), "rcept_no", "left_semi")
        .join(summaries.select("rcept_no"), "rcept_no", "left_anti")
        .join(best, "corp_code", "inner")
    )
    top = rows.orderBy(F.col("combined_score").desc(), "rcept_no").limit(k)
    return top.join(companies.select("corp_code", "corp_name"), "corp_code", "left").select(
        "rcept_no", "corp_code", "corp_name", "combined_score"
    )


PROMPT_TEMPLATE = (
    "You are an equity analyst. Summarise the business of %s from its annual report excerpt below. "
    "Answer with one JSON object with the fields business_summary (text), product_mix (a list of "
    "objects with product and ratio), investment_point (text) and risk_factor (text).\n\n%s"
)


def summary_prompts(candidates: DataFrame, sections: DataFrame, max_chars: int = 4000, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """A summarisation request per candidate: name, expected answer shape and the first ``max_chars`` characters."""
    j = candidates.join(sections.select("rcept_no", "business_content_txt"), "rcept_no", "left")
    excerpt = F.substring(F.coalesce(F.col("business_content_txt"), F.lit("")), 1, max_chars)
    return j.select("rcept_no", F.format_string(template, F.coalesce(F.col("corp_name"), F.lit("")), excerpt).alias("prompt"))


def backlog_candidates(sections: DataFrame, filings: DataFrame, companies: DataFrame, backlog: DataFrame, k: int = 20) -> DataFrame:
    """Filings whose business text mentions order backlog and have no backlog result yet, newest first."""
    rows = (
        sections.filter(mentions_backlog()).select("rcept_no")
        .join(filings.select("rcept_no", "corp_code", "rcept_dt"), "rcept_no", "inner")
        .join(companies.select("corp_code", "corp_name"), "corp_code", "inner")
        .join(backlog.select("rcept_no"), "rcept_no", "left_anti")
    )
    return rows.select("rcept_no", "corp_code", "corp_name", "rcept_dt").orderBy(
        F.col("rcept_dt").desc(), "rcept_no"
    ).limit(k)
