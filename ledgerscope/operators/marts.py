"""Yearly financial marts: the base, metrics by account name or label, growth, one-off items.

Every mart is one row per company, basis and fiscal year (EY). The ledger is
reduced by a grouped aggregation with map-side partial aggregation, so the
shuffle carries one partial row per EY and partition, not the ledger lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope import vocab
from ledgerscope.functions.columns import EY, ENTITY, contains_any, safe_div
from ledgerscope.functions.ranking import exact_median
from ledgerscope.workspace import materialize

METRICS = ["revenue", "op_income", "net_income", "assets", "liabilities", "equity"]
GROWTH = ["revenue", "op_income", "net_income"]
MART_COLUMNS = EY + METRICS + ["roe", "opm", "debt_ratio"] + [f"yoy_{m}" for m in GROWTH]


def financial_base(ledger: DataFrame) -> DataFrame:
    """Ledger rows that carry an amount, all columns unchanged."""
    return ledger.filter(F.col("amount").isNotNull())


def annual_base(ledger: DataFrame) -> DataFrame:
    """Annual-report rows with an amount."""
    return ledger.filter((F.col("reprt_code") == vocab.ANNUAL) & F.col("amount").isNotNull())


def _ratios(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("roe", safe_div(F.col("net_income"), F.col("equity")))
        .withColumn("opm", safe_div(F.col("op_income"), F.col("revenue")))
        .withColumn("debt_ratio", safe_div(F.col("liabilities"), F.col("assets")))
    )


def metrics_by_name(ledger: DataFrame, keywords=vocab.METRIC_NAME_KEYWORDS,
                    statements: dict[str, list[str]] | None = None) -> DataFrame:
    """Per annual EY, the MAX amount among names holding each metric's keywords, plus ratios.

    Names match in any statement by default (so a keyword can also hit, say,
    a cash-flow line); ``statements`` maps a metric to the statements it may
    come from. MAX ignores exact repeats, so the base needs no de-duplication.
    """
    return _ratios(annual_base(ledger).groupBy(*EY).agg(*largest_named(METRICS, keywords, statements)))


def largest_named(metrics: list[str], keywords=vocab.METRIC_NAME_KEYWORDS, statements: dict[str, list[str]] | None = None) -> list[Column]:
    """Aggregates: for each metric the MAX amount among names holding one of its keywords."""
    statements = statements or {}

    def match(m: str):
        cond = contains_any(F.col("account_nm"), keywords[m])
        if m in statements:
            cond = cond & F.col("sj_div").isin(list(statements[m]))
        return cond

    return [F.max(F.when(match(m), F.col("amount"))).alias(m) for m in metrics]


def growth_yoy(metrics: DataFrame) -> DataFrame:
    """Year-on-year change against the entity's previous existing row, sign of the base kept."""
    w = Window.partitionBy(*ENTITY).orderBy("bsns_year")
    out = metrics
    for m in GROWTH:
        prev = F.lag(m).over(w)
        out = out.withColumn(f"yoy_{m}", safe_div(F.col(m) - prev, prev))
    return out


def financial_marts(ledger: DataFrame) -> DataFrame:
    """Metrics by account name with growth: the yearly profitability and leverage mart."""
    return growth_yoy(metrics_by_name(ledger)).select(*MART_COLUMNS)


def metrics_by_label(labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """The yearly mart with rows chosen by discovered (metric, account_std) labels.

    The label-to-metric map is tiny (one row per label and metric) and joined
    by broadcast; an EY with no matching label survives with NULL metrics.
    """
    base = annual_base(labelled)
    label_map = labels.groupBy("account_std").agg(F.collect_set("metric").alias("_metrics"))
    joined = base.join(F.broadcast(label_map), "account_std", "left")
    aggs = [
        F.max(F.when(F.array_contains(F.col("_metrics"), m), F.col("amount"))).alias(m) for m in METRICS
    ]
    return growth_yoy(_ratios(joined.groupBy(*EY).agg(*aggs))).select(*MART_COLUMNS)


def distinct_rows(ledger: DataFrame) -> DataFrame:
    """Collapse exact repeated ledger rows.

    Copies are equal in every column, so a plain ``distinct`` is exact; it
    plans as a hash aggregation with map-side de-duplication, where picking
    one row per key would need a sort-based aggregation over the ledger.
    """
    return ledger.distinct()


def non_recurring_items(ledger: DataFrame, reports: list[str] | None = None) -> DataFrame:
    """Per EY, one-off gains and losses of income statement rows.

    All report types count by default (quarterly items are set against annual
    income); ``reports`` narrows the rows, e.g. to the annual report only.
    """
    rows = ledger.filter(F.col("amount").isNotNull() & F.col("sj_div").isin("IS", "CIS"))
    if reports is not None:
        rows = rows.filter(F.col("reprt_code").isin(list(reports)))
    gain = contains_any(F.col("account_nm"), vocab.NON_RECURRING_GAIN_KEYWORDS, ignore_case=False)
    loss = contains_any(F.col("account_nm"), vocab.NON_RECURRING_LOSS_KEYWORDS, ignore_case=False)
    # Only the few one-off rows are shuffled to remove copies.
    sums = distinct_rows(rows.filter(gain | loss)).groupBy(*EY).agg(
        F.sum(F.when(gain, F.col("amount"))).alias("gain"), F.sum(F.when(loss, F.col("amount"))).alias("loss")
    )
    return rows.select(*EY).distinct().join(sums, EY, "left").select(
        *EY, F.coalesce("gain", F.lit(0.0)).alias("non_recurring_gain"), F.coalesce("loss", F.lit(0.0)).alias("non_recurring_loss")
    )


def adjusted_metrics(marts: DataFrame, items: DataFrame, tax_rate: float = vocab.NON_RECURRING_TAX_RATE) -> DataFrame:
    """Yearly metrics with one-off items and tax-adjusted net income."""
    j = marts.join(items, EY, "left")
    gain, loss = F.col("non_recurring_gain"), F.col("non_recurring_loss")
    adj = F.col("net_income") - (F.coalesce(gain, F.lit(0.0)) + F.coalesce(loss, F.lit(0.0))) * F.lit(1 - tax_rate)
    return j.select(
        *[F.col(c) for c in MART_COLUMNS],
        gain,
        loss,
        (gain + loss).alias("net_non_recurring"),
        F.when(F.col("net_income").isNotNull(), adj).alias("adj_net_income"),
    )


def peer_comparison(cash: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every company-year of a known industry with the exact medians of its peers.

    Peers share the industry code and the year; both bases count, and the row itself too.
    """
    peers = ["induty_code", "bsns_year"]
    ratios = ["roe", "opm", "fcf_margin", "capex_intensity"]
    rows = cash.filter("induty_code <> ''").select(*EY, "induty_code", "fcf_margin", "capex_intensity")
    rows = materialize(rows.join(metrics.select(*EY, "roe", "opm"), EY, "left"), "peers")
    out = rows.join(rows.groupBy(*peers).agg(F.count("*").alias("peers")), peers)
    for x in ratios:
        out = out.join(exact_median(rows.filter(F.col(x).isNotNull()), peers, F.col(x), f"median_{x}"), peers, "left")
    return out.select(*EY, "induty_code", "peers", *[c for x in ratios for c in (x, f"median_{x}")])


def trailing_year(ledger: DataFrame) -> DataFrame:
    """Twelve-month revenue, income and returns after every quarterly, half-year and annual report.

    A report covers its fiscal year from the start. What it lacks to twelve
    months comes from the year before: that year's annual figure less the one
    of the same report. Without both of these there is no figure.
    """
    rows = financial_base(ledger).filter(F.col("reprt_code").isin(vocab.REPORTS_BY_PERIOD))
    found = rows.groupBy(*EY, "reprt_code").agg(*largest_named([*GROWTH, "equity"]))
    entity = Window.partitionBy(*ENTITY)
    # Exactly one fiscal year earlier, however many rows lie between.
    year_before = entity.orderBy("bsns_year").rangeBetween(-1, -1)
    same_report = Window.partitionBy(*ENTITY, "reprt_code").orderBy("bsns_year").rangeBetween(-1, -1)
    annual = F.col("reprt_code") == vocab.ANNUAL

    def twelve_months(m: str) -> Column:
        before = F.max(F.when(annual, F.col(m))).over(year_before)
        return F.when(annual, F.col(m)).otherwise(F.col(m) + before - F.max(m).over(same_report)).alias(f"{m}_12m")

    place = F.struct("bsns_year", F.array_position(F.lit(vocab.REPORTS_BY_PERIOD), F.col("reprt_code")))
    out = found.select(*EY, "reprt_code", *[twelve_months(m) for m in GROWTH], "equity", (place == F.max(place).over(entity)).alias("latest"))
    return out.select(
        "corp_code", "fs_div", "bsns_year", "reprt_code", *[f"{m}_12m" for m in GROWTH], "equity",
        safe_div(F.col("op_income_12m"), F.col("revenue_12m")).alias("opm_12m"),
        safe_div(F.col("net_income_12m"), F.col("equity")).alias("roe_12m"), "latest",
    )
