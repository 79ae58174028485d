"""Data-quality checks over the ledger and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope import vocab
from ledgerscope.functions.columns import EY, contains_any
from ledgerscope.operators.accounts import relabel_from_scratch
from ledgerscope.operators.marts import annual_base, largest_named
from ledgerscope.operators.scoring import ranked_top
from ledgerscope.sources.statements import LEDGER_KEY
from ledgerscope.workspace import materialize, tasks_for


def completeness_profile(ledger: DataFrame, columns=("amount", "account_std")) -> DataFrame:
    """One row: row count, NULL and non-NULL counts per column, complete rows, distinct keys."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [F.count_if(F.col(c).isNull()).cast("long").alias(f"nulls_{c}"), F.count(c).alias(f"nonnull_{c}")]
    complete = None
    for c in ledger.columns:
        cond = F.col(c).isNotNull()
        complete = cond if complete is None else complete & cond
    aggs += [
        F.count_if(complete).cast("long").alias("complete_rows"),
        F.count_distinct(*[F.col(c) for c in LEDGER_KEY]).alias("distinct_keys"),
    ]
    # Dealt out by key first, a task meets few distinct keys. Otherwise it would hold all those of its part of the files.
    return ledger.repartition(tasks_for(ledger), *LEDGER_KEY).agg(*aggs)


def tiny_assets(marts: DataFrame, upper: float = 1_000_000.0) -> DataFrame:
    """Company-years with 0 < assets < ``upper``: a suspected unit error."""
    return marts.filter((F.col("assets") > 0) & (F.col("assets") < upper)).select(*EY, "assets")


def extreme_roe(marts: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Company-years with roe above ``threshold``, largest first."""
    return marts.filter(F.col("roe") > threshold).select(*EY, "net_income", "equity", "roe").orderBy(
        F.col("roe").desc(), "corp_code", "fs_div", "bsns_year"
    )


def earnings_cash_gap(cash: DataFrame, min_income: float = 1e9) -> DataFrame:
    """Profitable company-years with negative operating cash flow, widest gap first."""
    rows = cash.filter((F.col("net_income") > min_income) & (F.col("cfo") < 0))
    return rows.select(*EY, "net_income", "cfo", (F.col("cfo") - F.col("net_income")).alias("gap")).orderBy(
        "gap", "corp_code", "fs_div", "bsns_year"
    )


def largest_capex(cash: DataFrame, k: int = 10, entity: tuple[str, str] | None = None) -> DataFrame:
    """The ``k`` company-years with the largest CAPEX by absolute size.

    Given ``entity`` as (corp_code, fs_div), that entity's CAPEX, owner
    earnings and free cash flow for every year instead, oldest first.
    """
    if entity is not None:
        code, basis = entity
        one = cash.filter((F.col("corp_code") == code) & (F.col("fs_div") == basis))
        return one.select(*EY, "capex_total", "owner_earnings", "free_cash_flow").orderBy("bsns_year")
    rows = cash.filter(F.col("capex_total").isNotNull())
    top = ranked_top(rows, [F.abs("capex_total").desc(), "corp_code", "fs_div", "bsns_year"], k)
    return top.select("rank", *EY, "capex_total", "owner_earnings", "free_cash_flow")


def large_adjustments(adjusted: DataFrame, threshold: float = 1e9) -> DataFrame:
    """Company-years whose one-off adjustment moves net income by more than ``threshold``."""
    diff = F.abs(F.col("net_income") - F.col("adj_net_income"))
    return adjusted.filter(diff > threshold).select(*EY, "net_income", "adj_net_income").orderBy(
        diff.desc(), "corp_code", "fs_div", "bsns_year"
    )


def capex_mapping_audit(ledger: DataFrame, rules: DataFrame, prefix: str = "CAPEX", n: int = 30) -> DataFrame:
    """Three audit stages: common plant/intangible cash-flow names, CAPEX rules, labelled rows per CAPEX label."""
    cf = ledger.filter((F.col("sj_div") == "CF") & contains_any(F.col("account_nm"), ["유형자산", "무형자산"], False))
    names = ranked_top(
        cf.groupBy("account_nm").agg(F.count(F.lit(1)).alias("cnt")), [F.col("cnt").desc(), "account_nm"], n
    ).select(F.lit("names").alias("stage"), F.col("account_nm").alias("name"), "cnt")
    rule_rows = rules.filter(F.col("account_std").startswith(prefix)).groupBy(F.col("pattern").alias("name")).agg(
        F.count(F.lit(1)).alias("cnt")
    ).select(F.lit("rules").alias("stage"), "name", "cnt")
    labelled = (
        relabel_from_scratch(ledger, vocab.CASH_MART_RULES)
        .filter(F.col("account_std").startswith(prefix))
        .groupBy("account_std")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.lit("labelled").alias("stage"), F.col("account_std").alias("name"), "cnt")
    )
    return names.unionByName(rule_rows).unionByName(labelled)


def mart_health(marts: DataFrame, cash: DataFrame, yearly: DataFrame) -> DataFrame:
    """Per year of the yearly mart: rows, key figures present, suspicious company-years, and scored ones."""
    tally = lambda df, name: df.groupBy("bsns_year").agg(F.count("*").alias(name))
    figures = {"with_revenue": "revenue", "with_roe": "roe", "with_opm": "opm", "with_assets": "assets"}
    out = marts.groupBy("bsns_year").agg(F.count("*").alias("rows"), *[F.count(c).alias(n) for n, c in figures.items()])
    counted = {
        "with_owner_earnings": cash.filter("owner_earnings is not null"),
        "tiny_assets": tiny_assets(marts),
        "extreme_roe": extreme_roe(marts),
        "cash_gap": earnings_cash_gap(cash),
        "scored": yearly,
    }
    for name, df in counted.items():
        out = out.join(tally(df, name), "bsns_year", "left")
    return out.select("bsns_year", "rows", *figures, *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in counted])


#: Core figures and the statement that files each.
FIGURE_STATEMENTS = {"revenue": "IS", "op_income": "IS", "net_income": "IS", "assets": "BS", "liabilities": "BS", "equity": "BS"}


def missing_figure_names(ledger: DataFrame) -> DataFrame:
    """Account names filed by company-years in which a core figure was not found.

    Per figure and name: company-years that lack the figure and file the name,
    those that have it and file the name, and all that lack it. Names stand in
    the figure's own statement of annual reports, with an amount.
    """
    names = F.collect_set(F.when(F.col("sj_div").isin("IS", "BS"), F.struct("sj_div", "account_nm")))
    # One pass over the ledger: a company-year's figures and its few hundred names meet in one row.
    years = materialize(annual_base(ledger).groupBy(*EY).agg(*largest_named(list(FIGURE_STATEMENTS)), names.alias("names")), "filed_names")
    figures = F.array(*[F.struct(F.lit(f).alias("figure"), F.lit(s).alias("sj_div"), F.col(f).isNull().alias("lacks"))
                        for f, s in FIGURE_STATEMENTS.items()])
    each = years.select(F.explode(figures).alias("f"), "names")
    lacking = each.groupBy("f.figure").agg(F.count_if("f.lacks").alias("all_without"))
    filed = each.select("f.*", F.explode("names").alias("name")).filter("name.sj_div = sj_div")
    counts = filed.groupBy("figure", F.col("name.account_nm").alias("account_nm")).agg(
        F.count_if("lacks").alias("without_figure"), F.count_if(~F.col("lacks")).alias("with_figure")
    )
    return counts.filter("without_figure > 0").join(F.broadcast(lacking), "figure").select(  # one row for each of six figures
        "figure", "account_nm", "without_figure", "with_figure", "all_without"
    )
