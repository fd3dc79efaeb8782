"""Text formatting of numbers and dates for exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TINY = 2.0 ** -15   # below this, |x| * 10^4 < 0.5 and the value rounds to zero
_HUGE = 2.0 ** 47    # from here on, fractions are multiples of 2^-5, so fraction * 10^4 is exact
_WHOLE = 2.0 ** 53   # from here on, every double is a whole number


def with_fixed4(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: text of double ``source`` to four decimals, rounded exactly.

    Rounding uses the stored binary value, halves away from zero (as in
    JavaScript's ``toFixed``); NaN prints ``NaN``, infinities ``Infinity`` /
    ``-Infinity``, null stays null.  Java's ``%.4f`` instead rounds the
    shortest decimal form (27.94255, stored a hair below the half, would
    print ...26).  The double is split into an integer mantissa ``m`` and a
    power of two, so that ``|x| * 10^4 = m * 625 / 2^(k-4)``, and divided
    with exact long shifts.  Each step is its own projection so the
    generated code stays small.
    """
    x = F.col(source)
    # Only finite magnitudes in [2^-15, 2^47) go through the exact path.
    a = F.when(~F.isnan(x) & (F.abs(x) >= F.lit(_TINY)) & (F.abs(x) < F.lit(_HUGE)), F.abs(x))
    tmp = [f"_{target}_{i}" for i in range(6)]
    e0, e, m, s, q, n = tmp
    out = df.withColumn(e0, F.floor(F.log2(a)))
    out = out.withColumn(e, F.col(e0)
                         - F.when(a < F.pow(F.lit(2.0), F.col(e0)), 1).otherwise(0)
                         + F.when(a >= F.pow(F.lit(2.0), F.col(e0) + 1), 1).otherwise(0))
    out = out.withColumn(m, (a * F.pow(F.lit(2.0), F.lit(52) - F.col(e))).try_cast("long")
                         * F.lit(625))
    out = out.withColumn(s, (F.lit(48) - F.col(e)).cast("int"))
    out = out.withColumn(q, F.call_function("shiftright", F.col(m), F.col(s)))
    rem = F.col(m) - F.call_function("shiftleft", F.col(q), F.col(s))
    half = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(s) - 1)
    out = out.withColumn(n, F.when(F.abs(x) < F.lit(_TINY), F.lit(0).cast("long"))
                         .otherwise(F.col(q) + F.when(rem >= half, 1).otherwise(0)))
    frac = F.col(n) % F.lit(10000)
    whole = ((F.col(n) - frac) / F.lit(10000)).cast("long")
    body = F.concat(whole.cast("string"), F.lit("."), F.lpad(frac.cast("string"), 4, "0"))
    sign = F.when(x < F.lit(0.0), F.lit("-")).otherwise(F.lit(""))
    text = (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("NaN"))
            .when(x == F.lit(float("inf")), F.lit("Infinity"))
            .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
            .when(F.abs(x) >= F.lit(_WHOLE), F.format_string("%.4f", x))
            .when(F.abs(x) >= F.lit(_HUGE), F.concat(
                sign, F.floor(F.abs(x)).cast("string"), F.lit("."), F.lpad(
                    F.floor((F.abs(x) - F.floor(F.abs(x))) * 10000 + 0.5).cast("string"), 4, "0")))
            .otherwise(F.concat(sign, body)))
    return out.withColumn(target, text).drop(*tmp)
