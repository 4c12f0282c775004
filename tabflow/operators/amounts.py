"""Exact sums of arbitrary-precision decimal amounts.

Other tools write a third as ``0.3333333333333333``, and no Spark decimal type can represent every
such number. Truncating or rounding before summing can change the integer part of the result. Each
amount is therefore split into 15-digit *limbs*, one per row: limb 0 is the integer part, limb 1 the
first 15 decimal places, and so on. The limb is just another grouping key, so sums remain ordinary
partial aggregates and can be re-aggregated. Carries are propagated only in the final step.

Integer tables have no ``limb`` column and bypass the limb handling.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tabflow.functions.counts import MANTISSA, clean_amount, total
from tabflow.functions.evaluation import let
from tabflow.operators.stacking import union_all

LIMB = "limb"

_LIMB_DIGITS = 15
_INTEGER_PATTERN = rf"\A-?[0-9]{{1,{_LIMB_DIGITS}}}(?:\.0)?\z"
_AMOUNT_PATTERN = rf"\A{MANTISSA}(?:[eE][+-]?0*[0-9]{{1,18}})?\z"


def split_amounts(rows: DataFrame) -> DataFrame:
    """Explode a string or fractional ``value`` into one row per ``limb``, preserving its sign.

    Commas and padding are ignored. Nulls, non-numeric text and magnitudes of 10^15 or more become
    0. Limb 0 is always emitted; other limbs are emitted only if non-zero.
    """
    if "value" not in rows.columns or isinstance(
        rows.schema["value"].dataType, IntegralType
    ):
        return rows
    cleaned_df = rows.withColumn("value", clean_amount(F.col("value").cast("string")))
    limbs = cleaned_df.selectExpr(
        "* EXCEPT (value)", f"inline({_split_limbs_sql('value')})"
    )
    return limbs.withColumn("value", F.col("value").cast("decimal(18,0)"))


def limb_key(rows: DataFrame) -> list[str]:
    """Return the extra grouping keys for an intermediate sum: ``limb``, if the column exists."""
    return [LIMB] if LIMB in rows.columns else []


def union_amounts(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames, defaulting ``limb`` to 0 when only some of them have the column."""
    dfs = list(dfs)
    if any(map(limb_key, dfs)):
        dfs = [df if limb_key(df) else df.withColumn(LIMB, F.lit(0)) for df in dfs]
    return union_all(dfs)


def sum_amounts(
    rows: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Sum ``value`` per group and count the amounts matching each of the named ``conditions``.

    Limbs are summed exactly, then truncated toward zero to 15 decimal places. Nulls add 0.
    """
    is_integer_limb = F.col(LIMB) == 0 if limb_key(rows) else F.lit(True)
    counts = (
        F.count_if(is_integer_limb & condition).alias(name)
        for name, condition in conditions.items()
    )
    sums = rows.groupBy(*keys, *limb_key(rows)).agg(total().alias("value"), *counts)
    if not limb_key(rows):
        return sums
    return (
        sums.groupBy(*keys)
        .agg(
            total(F.when(is_integer_limb, F.col("value"))).alias("whole"),
            F.collect_list(F.when(~is_integer_limb, F.struct(LIMB, "value"))).alias(
                "fraction"
            ),
            *(F.sum(name).alias(name) for name in conditions),
        )
        .selectExpr(
            *keys, f"{_propagate_carry_sql('whole', 'fraction')} AS value", *conditions
        )
    )


def _split_limbs_sql(text: str) -> str:
    """Build SQL that splits a cleaned amount string into an array of limbs."""

    def integer_limb_sql(value: str) -> str:
        return f"array(struct(0L AS limb, bigint({value}) AS value))"

    sign = f"IF(startswith({text}, '-'), -1, 1)"
    mantissa = f"regexp_extract({text}, '[0-9.]+', 0)"
    exponent = f"coalesce(try_cast(regexp_extract({text}, '[eE](.*)', 1) AS BIGINT), 0)"
    # Number of significant digits before the decimal point; negative for values such as 0.05.
    n_integer_digits = (
        f"length(digits) - length(split_part({mantissa}, '.', 2)) + {exponent}"
    )
    padded_digits = f"repeat('0', int(pmod(-n_whole, {_LIMB_DIGITS}))) || digits"
    limbs = f"""transform(
        regexp_extract_all({padded_digits}, '.{{1,{_LIMB_DIGITS}}}', 0),
        (piece, place) -> struct(
            ({_LIMB_DIGITS} - n_whole) DIV {_LIMB_DIGITS} + place AS limb,
            {sign} * bigint(rpad(piece, {_LIMB_DIGITS}, '0')) AS value))"""
    limbs = f"""IF(
        digits = '' OR n_whole > {_LIMB_DIGITS},
        {integer_limb_sql("0")},
        IF(n_whole > 0, array(), {integer_limb_sql("0")}) || filter({limbs}, l -> l.value != 0))"""
    limbs = let(
        "digits",
        f"ltrim('0', replace({mantissa}, '.'))",
        let("n_whole", n_integer_digits, limbs),
    )
    return f"""CASE
        WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN {integer_limb_sql(f"substring_index({text}, '.', 1)")}
        WHEN {text} RLIKE r'{_AMOUNT_PATTERN}' THEN {limbs}
        ELSE {integer_limb_sql("0")} END"""


def _propagate_carry_sql(integer_part: str, fractional_limbs: str) -> str:
    """Build SQL that carries from the least significant limb to limb 1 and adds the integer part."""
    # Divisors for carrying across 0, 1, 2 or more limbs. The last is larger than any possible sum.
    divisors = ", ".join(
        f"{10**power}BD" for power in (0, _LIMB_DIGITS, 2 * _LIMB_DIGITS, 37)
    )
    step_sql = let(
        "divisor",
        f"array({divisors})[int(least(below.limb - l.limb, 3))]",
        """struct(
            l.limb AS limb,
            CAST(l.value + floor((below.value - pmod(below.value, divisor)) / divisor)
                AS DECIMAL(38, 0)) AS value,
            below.is_cut OR below.value % divisor != 0 AS is_cut)""",
    )
    carry_sql = f"""aggregate(
        sort_array({fractional_limbs} || array(struct(1L AS limb, 0BD AS value)), false),
        struct(bigint(NULL) AS limb, CAST(0 AS DECIMAL(38, 0)) AS value, false AS is_cut),
        (below, l) -> {step_sql})"""
    # Carries use floor division, so negative sums need a correction to truncate toward zero.
    truncate_sql = f"CAST(units + int(units < 0 AND top.is_cut) || 'e-{_LIMB_DIGITS}' AS DECIMAL(38, {_LIMB_DIGITS}))"
    return let(
        "top",
        carry_sql,
        let(
            "units", f"{integer_part} * {10**_LIMB_DIGITS}BD + top.value", truncate_sql
        ),
    )
