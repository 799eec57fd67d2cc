"""Column expressions that test whether a string could be text-encoded random bytes.

Each test returns a p-value under the null hypothesis that the symbols were drawn independently and
uniformly from the encoding's alphabet. Words, paths and identifiers get small p-values; keys do not.
"""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_sort,
    cbrt,
    coalesce,
    exp,
    least,
    lit,
    octet_length,
    position,
    regexp_count,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from tilth.llm.columns import array_sum, let

_BASE62 = digits + ascii_uppercase + ascii_lowercase

# Encodings from narrowest to widest: name, alphabet, and whether a digit is required. Without that
# requirement, every all-uppercase or all-lowercase word would match base32 or base36.
ENCODINGS = (
    ("hex", digits + "abcdef", True),
    ("hex", digits + "ABCDEF", True),
    ("base32", "234567" + ascii_uppercase, True),
    ("base36", digits + ascii_lowercase, True),
    ("base36", digits + ascii_uppercase, True),
    ("base62", _BASE62, False),
    ("base64", _BASE62 + "+/", False),
    ("base64url", _BASE62 + "_-", False),
    ("mixed", _BASE62 + "+/_-", False),
)

_SYMBOL_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")


def infer_encoding(token: Column) -> Column:
    """Return ``(name, alphabet)`` for the narrowest of ``ENCODINGS`` that matches ``token``, or null if none does."""
    return coalesce(
        *(
            when(
                token.rlike(f"^{'(?=.*[0-9])' if needs_digit else ''}[{alphabet}]+$"),
                struct(lit(name).alias("name"), lit(alphabet).alias("alphabet")),
            )
            for name, alphabet, needs_digit in ENCODINGS
        )
    )


def randomness_p_values(token: Column, alphabet: Column) -> Column:
    """Return the p-values ``(symbols, classes, runs, serial)`` for a token of two or more symbols from ``alphabet``."""
    alphabet_size = F.length(alphabet)
    centred = transform(
        split(token, ""),
        lambda symbol: position(symbol, alphabet) - (alphabet_size + 1) / 2,
    )
    return let(
        centred,
        lambda values: struct(
            _symbol_uniformity(token, alphabet).alias("symbols"),
            _class_uniformity(token, alphabet).alias("classes"),
            _runs_test(values).alias("runs"),
            _serial_correlation(values, alphabet_size).alias("serial"),
        ),
    )


def combined_p_value(token: Column, alphabet: Column) -> Column:
    """Combine the four p-values with the Bonferroni correction, which is valid even though the tests are dependent."""
    return let(
        randomness_p_values(token, alphabet),
        lambda p: least(
            lit(1.0), 4 * least(p["symbols"], p["classes"], p["runs"], p["serial"])
        ),
    )


def rejection_cutoff(p_values: Column, fdr: float) -> Column:
    """Return the largest p-value that Benjamini-Hochberg rejects at false discovery rate ``fdr``, or -1 if none."""
    significant = let(
        array_sort(p_values),
        lambda sorted_p: F.filter(
            sorted_p, lambda p, i: p <= fdr * (i + 1) / size(sorted_p)
        ),
    )
    return coalesce(array_max(significant), lit(-1.0))


def _symbol_uniformity(token: Column, alphabet: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test on the symbol counts."""

    def compute_statistic(length: Column) -> Column:
        expected = length / octet_length(alphabet)
        counts = transform(
            split(alphabet, ""),
            lambda symbol: length - octet_length(replace(token, symbol)),
        )
        return array_sum(
            transform(counts, lambda count: (count - expected) ** 2 / expected)
        )

    return _chi_squared_tail(
        let(octet_length(token), compute_statistic), F.length(alphabet) - 1
    )


def _class_uniformity(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value with symbols grouped into digits, uppercase, lowercase and punctuation.

    A token shorter than its alphabet is too small a sample for per-symbol counts, but enough for these classes.
    """

    def count_class(pattern: str) -> Column:
        proportion = regexp_count(alphabet, lit(pattern)) / F.length(alphabet)
        return struct(
            regexp_count(token, lit(pattern)).alias("seen"),
            (proportion * F.length(token)).alias("due"),
        )

    def compute_p_value(class_counts: Column) -> Column:
        statistic = array_sum(
            transform(class_counts, lambda c: (c["seen"] - c["due"]) ** 2 / c["due"])
        )
        return _chi_squared_tail(statistic, size(class_counts) - 1)

    return let(
        F.filter(array(*map(count_class, _SYMBOL_CLASSES)), lambda c: c["due"] > 0),
        compute_p_value,
    )


def _runs_test(centred: Column) -> Column:
    """Test runs above and below the alphabet's midpoint.

    All alphabets have an even size, so each step ends a run with probability 1/2.
    """
    num_steps = size(centred) - 1
    sign_changes = size(
        F.filter(_adjacent_products(centred), lambda product: product < 0)
    )
    return _two_sided_p_value((2 * sign_changes - num_steps) / sqrt(num_steps))


def _serial_correlation(centred: Column, alphabet_size: Column) -> Column:
    """Test the lag-1 autocorrelation of the symbols, using the alphabet's known mean and variance."""
    variance = (alphabet_size * alphabet_size - 1) / 12
    return _two_sided_p_value(
        array_sum(_adjacent_products(centred)) / variance / sqrt(size(centred) - 1)
    )


def _adjacent_products(values: Column) -> Column:
    return transform(
        F.slice(values, 2, size(values)),
        lambda value, prev_index: value * values[prev_index],
    )


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the upper-tail probability with the Wilson-Hilferty (cube root) normal approximation."""
    variance = 2 / (9 * dof)
    z_score = (cbrt(statistic / dof) - 1 + variance) / sqrt(variance)
    return let(
        z_score,
        lambda z: let(
            _two_sided_p_value(z) / 2,
            lambda tail: when(z > 0, tail).otherwise(1 - tail),
        ),
    )


def _two_sided_p_value(z_score: Column) -> Column:
    """Approximate P(|Z| > |z_score|) for a standard normal Z to within 0.3%, using the Borjesson-Sundberg formula."""
    return let(
        F.abs(z_score),
        lambda z: 0.7978845608
        * exp(-z * z / 2)
        / (0.661 * z + 0.339 * sqrt(z * z + 5.51)),
    )
