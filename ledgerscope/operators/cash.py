"""Cash marts: cash-flow components, industry CAPEX policy, free cash flow and owner earnings.

Cash formulas shared by every variant:
  free_cash_flow = cfo - capex_total              (NULL when cfo is NULL)
  owner_earnings = net_income + depreciation - capex_total
                   (depreciation NULL as 0; NULL when net_income is NULL)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope import vocab
from ledgerscope.functions.columns import EY, safe_div
from ledgerscope.functions.ranking import exact_median
from ledgerscope.operators.accounts import relabel_from_scratch
from ledgerscope.operators.marts import annual_base, distinct_rows

COMPONENT_COLUMNS = [c.lower() for c in vocab.INVESTMENT_COMPONENTS]
OPERATING_COLUMNS = [c.lower() for c in vocab.OPERATING_COMPONENTS]
CASH_BASE = ["cfo", "net_income", "depreciation", "revenue"]
CASH_SUMS = {"cfo": ["영업활동현금흐름"], "depreciation": ["감가상각비"], "net_income": ["당기순이익"], "revenue": ["매출액"]}


def _label_sum(labels: list[str]) -> Column:
    """SUM of amounts whose label is one of ``labels``; NULL when no row matches."""
    return F.sum(F.when(F.col("account_std").isin(labels), F.col("amount")))


def _cash_formulas(df: DataFrame, capex: Column) -> DataFrame:
    fcf = F.when(F.col("cfo").isNotNull(), F.col("cfo") - capex)
    owner = F.when(
        F.col("net_income").isNotNull(),
        F.col("net_income") + F.coalesce(F.col("depreciation"), F.lit(0.0)) - capex,
    )
    return df.withColumn("free_cash_flow", fcf).withColumn("owner_earnings", owner)


def _strict_labelled(ledger: DataFrame) -> DataFrame:
    """Annual rows with the cash marts' own labels; the stored label stays, so only exact copies are equal rows."""
    return relabel_from_scratch(annual_base(ledger).withColumn("stored_label", F.col("account_std")), vocab.CASH_MART_RULES)


def _label_sums(src: DataFrame, sums: dict[str, list[str]], every_entity_year: bool = False) -> DataFrame:
    """Per EY with a row of any of the labels, the sum of each label group. Copies of a row count once.

    Rows are reduced to the labels asked for before copies are removed, so most
    of the ledger is never shuffled. With ``every_entity_year``, an EY that has
    only other rows in ``src`` gets a row of NULLs.
    """
    wanted = F.col("account_std").isin(sorted({label for labels in sums.values() for label in labels}))
    if every_entity_year:
        # All that other rows tell is their EY. Without the rest they are copies too, so one reading of the ledger is enough.
        rows = src.select(*[F.col(c) if c in EY else F.when(wanted, F.col(c)).alias(c) for c in src.columns])
    else:
        rows = src.filter(wanted)
    return distinct_rows(rows).groupBy(*EY).agg(*[_label_sum(labels).alias(name) for name, labels in sums.items()])


def cash_strict(ledger: DataFrame) -> DataFrame:
    """Strict cash mart: CAPEX from the two acquisition labels; an EY with no cash label is absent."""
    sums = _label_sums(
        _strict_labelled(ledger), CASH_SUMS | {"capex_ppe": ["CAPEX_유형자산"], "capex_int": ["CAPEX_무형자산"]}
    )
    capex = F.coalesce(F.col("capex_ppe"), F.lit(0.0)) + F.coalesce(F.col("capex_int"), F.lit(0.0))
    out = _cash_formulas(sums.withColumn("capex_total", capex), F.col("capex_total"))
    return out.withColumn("fcf_margin", safe_div(F.col("free_cash_flow"), F.col("revenue"))).select(
        *EY, "cfo", "depreciation", "net_income", "revenue", "capex_ppe", "capex_int",
        "capex_total", "free_cash_flow", "owner_earnings", "fcf_margin",
    )


def cash_broad(ledger: DataFrame) -> DataFrame:
    """Broad cash mart over every annual EY; missing CAPEX counts as 0 in the formulas."""
    src = _strict_labelled(ledger)
    capex = {"capex_strict": vocab.STRICT_CAPEX_LABELS, "capex_broad": vocab.BROAD_CAPEX_LABELS}
    sums = _label_sums(src, CASH_SUMS | capex, every_entity_year=True)
    out = _cash_formulas(sums.withColumn("capex_total", F.col("capex_broad")), F.coalesce(F.col("capex_total"), F.lit(0.0)))
    return out.select(
        *EY, "cfo", "depreciation", "net_income", "revenue", "capex_strict", "capex_broad",
        "capex_total", "free_cash_flow", "owner_earnings",
    )


def cash_components(labelled: DataFrame, companies: DataFrame) -> DataFrame:
    """Per annual EY: cash components over label synonyms and the fourteen investment components.

    Aggregates first, then attaches the industry (the master is unique by
    company), so the company join sees one row per EY instead of every line.
    """
    src = annual_base(labelled)
    investments = {label.lower(): [label] for label in vocab.INVESTMENT_COMPONENTS}
    wide = _label_sums(src, vocab.CASH_SYNONYMS | investments, every_entity_year=True)
    industry = companies.select("corp_code", "induty_code")
    return wide.join(industry, "corp_code", "left").select(*EY, "induty_code", *CASH_BASE, *COMPONENT_COLUMNS)


def industry_capex_policy(components: DataFrame, coverage_min: float = 0.20, intensity_min: float = 0.005) -> DataFrame:
    """Per industry and operating component: coverage, median intensity and the CAPEX flag.

    coverage is the share of the industry's company-years with a non-zero value;
    med_intensity is the exact interpolated median of |value| / revenue over all years.
    """
    rows = components.filter(F.col("induty_code").isNotNull() & (F.col("induty_code") != ""))
    long = (
        rows.select("induty_code", "revenue", *OPERATING_COLUMNS)
        .unpivot(["induty_code", "revenue"], OPERATING_COLUMNS, "component", "value")
        .withColumn("component", F.upper("component"))
    )
    keys = ["induty_code", "component"]
    coverage = long.groupBy(*keys).agg(
        F.avg(F.when(F.col("value").isNotNull() & (F.col("value") != 0), 1.0).otherwise(0.0)).alias("coverage")
    )
    intensity = exact_median(long, keys, safe_div(F.abs(F.col("value")), F.col("revenue")), "med_intensity")
    stats = coverage.join(intensity, keys, "left")
    flag = F.when(
        (F.col("coverage") >= coverage_min) & (F.col("med_intensity") >= intensity_min), F.lit(1)
    ).otherwise(F.lit(0))
    return stats.select(*keys, "coverage", "med_intensity", flag.cast("int").alias("use_flag"))


def cash_by_policy(components: DataFrame, policy: DataFrame, abs_capex: bool = False) -> DataFrame:
    """The default cash mart: CAPEX = the components the industry's policy flags.

    The flagged-component sets (one small row per industry) join by industry.
    Component values keep their sign, so an outflow filed as negative raises
    free cash flow; ``abs_capex`` counts every flagged component by its size.
    """
    flagged = policy.filter(F.col("use_flag") == 1).groupBy("induty_code").agg(
        F.collect_set("component").alias("_capex_set")
    )
    j = components.join(flagged, "induty_code", "left")
    capex = sum(
        (
            F.when(
                F.array_contains(F.col("_capex_set"), c.upper()),
                F.coalesce(F.abs(F.col(c)) if abs_capex else F.col(c), F.lit(0.0)),
            ).otherwise(
                F.lit(0.0)
            )
            for c in OPERATING_COLUMNS
        ),
        F.lit(0.0),
    )
    invest = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in COMPONENT_COLUMNS), F.lit(0.0))
    out = _cash_formulas(j.withColumn("capex_total", capex).withColumn("invest_total", invest), F.col("capex_total"))
    return out.select(
        *EY, "induty_code", *CASH_BASE, "capex_total", "invest_total", "free_cash_flow", "owner_earnings",
        safe_div(F.col("free_cash_flow"), F.col("revenue")).alias("fcf_margin"),
        safe_div(F.col("capex_total"), F.col("revenue")).alias("capex_intensity"),
        safe_div(F.col("cfo"), F.col("net_income")).alias("cash_conversion"),
    )
