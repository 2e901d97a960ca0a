"""Statistical randomness tests for strings, implemented with built-in Spark functions.

The null hypothesis is that characters are independent and uniform over the alphabet of the
string's encoding. Random keys satisfy it; words, names, paths and counters fail at least one test.
"""

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from cratelake.llm.expressions import let, total

# The character classes of each encoding, narrowest encoding first.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "lower_base32": (ascii_lowercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "-_"),
}

# Scale and coefficients of the erfc approximation in Abramowitz and Stegun, 7.1.26.
ERFC_SCALE = 0.3275911
ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def infer_encoding(token: Column) -> Column:
    """Return the narrowest encoding that matches ``token``, or null if none does.

    Encodings with digits and a single letter case require both, so plain words do not match them.
    """
    branches = []
    for name, classes in ENCODINGS.items():
        lookaheads = (
            "".join(f"(?=.*[{chars}])" for chars in classes)
            if len(classes) == 2
            else ""
        )
        branches.append(
            F.when(
                token.rlike(rf"\A{lookaheads}[{re.escape(''.join(classes))}]++\z"), name
            )
        )
    return F.coalesce(*branches)


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Return the combined p-value of the randomness tests, given the token's length and encoding.

    Each test produces a z-score from moments that are exact for the token's length. The sum of
    squared z-scores is treated as chi-squared with three degrees of freedom.
    """
    distributions = F.create_map(
        *(
            item
            for name in ENCODINGS
            for item in (F.lit(name), _encoding_distribution(name))
        )
    )

    def sum_squared_scores(law: Column) -> Column:
        tests = (_uniformity_score, _runs_score, _serial_score)
        return sum(F.pow(test(token, law), 2) for test in tests)

    return let(let(distributions[encoding], sum_squared_scores), _chi_squared_tail)


def _encoding_distribution(encoding: str) -> Column:
    """Build a struct describing an encoding's null distribution.

    It holds the alphabet, each character's class, and the probabilities that two and three random
    characters belong to the same class.
    """
    classes = ENCODINGS[encoding]
    alphabet = "".join(classes)
    class_probs = [len(chars) / len(alphabet) for chars in classes]
    class_ids = "".join(
        str(class_id) * len(chars) for class_id, chars in enumerate(classes)
    )
    return F.struct(
        F.lit(alphabet).alias("alphabet"),
        F.lit(list(alphabet)).alias("letters"),
        F.lit(float(len(alphabet))).alias("size"),
        F.lit(class_ids).alias("classes"),
        F.lit(sum(prob**2 for prob in class_probs)).alias("two_alike"),
        F.lit(sum(prob**3 for prob in class_probs)).alias("three_alike"),
    )


def _length(token: Column) -> Column:
    return F.octet_length(token).cast("double")


def _uniformity_score(token: Column, law: Column) -> Column:
    """Return the z-score of Pearson's chi-squared statistic over the alphabet.

    Keys are shorter than their alphabets, so the statistic is more skewed than its asymptotic
    distribution. The degrees of freedom are matched to its third moment before applying the
    Wilson-Hilferty transform.
    """
    n, k = _length(token), law["size"]
    squared_counts = F.transform(
        law["letters"], lambda c: F.pow(n - _length(F.replace(token, c)), 2)
    )
    statistic = k * total(squared_counts) / n - n
    variance = 2 * (k - 1) * (n - 1) / n
    dof = 4 * (k - 1) * (n - 1) * n / F.pow(k + 2 * n - 6, 2)
    ratio = 1 + (statistic - (k - 1)) * F.sqrt(2 / (dof * variance))
    cbrt_variance = 2 / (9 * dof)
    return (F.cbrt(F.greatest(ratio, F.lit(0.0))) - 1 + cbrt_variance) / F.sqrt(
        cbrt_variance
    )


def _runs_score(token: Column, law: Column) -> Column:
    """Return the runs-test z-score over digits, uppercase, lowercase and symbols."""
    n, p_same = _length(token), law["two_alike"]
    class_ids = F.call_function("translate", token, law["alphabet"], law["classes"])
    n_runs = F.regexp_count(class_ids, F.lit("0+|1+|2+|3+"))
    variance = (n - 1) * p_same * (1 - p_same) + 2 * (n - 2) * (
        law["three_alike"] - p_same * p_same
    )
    return (n_runs - 1 - (n - 1) * (1 - p_same)) / F.sqrt(variance)


def _serial_score(token: Column, law: Column) -> Column:
    """Return the z-score of the lag-1 serial correlation between character values."""
    k = law["size"]
    centred = F.transform(
        F.split(token, ""), lambda c: F.instr(law["alphabet"], c) - (k + 1) / 2
    )

    def lagged_products(values: Column) -> Column:
        return F.transform(
            values, lambda value, i: value * F.zeroifnull(F.get(values, i + 1))
        )

    return (
        total(let(centred, lagged_products))
        / ((k * k - 1) / 12)
        / F.sqrt(_length(token) - 1)
    )


def _chi_squared_tail(statistic: Column) -> Column:
    t = 1 / (1 + ERFC_SCALE * F.sqrt(statistic / 2))
    series = sum(
        c * F.pow(t, power) for power, c in enumerate(ERFC_COEFFICIENTS, start=1)
    )
    tail = (series + F.sqrt(2 * statistic / math.pi)) * F.exp(-statistic / 2)
    return F.when(tail > 1, 1.0).otherwise(tail)
