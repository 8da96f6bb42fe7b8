"""Statistical tests for whether a token, such as a key or password, could be a random string in some encoding."""

import math
from collections import Counter
from string import ascii_lowercase, ascii_uppercase, digits

# The character classes of each encoding, ordered by increasing alphabet size.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "HEX": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "BASE36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": ("+/" + digits, ascii_uppercase, ascii_lowercase),
    "base64url": ("-_" + digits, ascii_uppercase, ascii_lowercase),
}
_SYMBOL_VALUES = {
    name: {symbol: k for k, symbol in enumerate("".join(classes))}
    for name, classes in ENCODINGS.items()
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that contains all the token's symbols, or None."""
    symbols = set(token)
    return next(
        (name for name, values in _SYMBOL_VALUES.items() if symbols <= values.keys()),
        None,
    )


def chi_squared_tail(statistic: float, degrees_of_freedom: int) -> float:
    """Return the probability that a chi-squared variable exceeds ``statistic`` (the survival function)."""
    half_stat = max(statistic, 0) / 2
    tail, shape = (
        (math.erfc(math.sqrt(half_stat)), 0.5)
        if degrees_of_freedom % 2
        else (math.exp(-half_stat), 1.0)
    )
    while 2 * shape < degrees_of_freedom and half_stat:
        tail += math.exp(
            shape * math.log(half_stat) - half_stat - math.lgamma(shape + 1)
        )
        shape += 1
    return min(tail, 1.0)


def run_randomness_tests(token: str, encoding: str) -> list[float]:
    """Return four p-values for a token of at least two symbols. Small values are evidence against randomness.

    The tests are chi-squared tests on symbol and character class frequencies, a runs test on the lower and upper
    halves of the alphabet, and a lag-1 serial correlation test.
    """
    n = len(token)
    base = len(_SYMBOL_VALUES[encoding])
    counts = Counter(token)
    symbol_chi2 = sum(count**2 for count in counts.values()) * base / n - n
    classes = ENCODINGS[encoding]
    class_chi2 = (
        sum(
            sum(map(counts.__getitem__, members)) ** 2 / len(members)
            for members in classes
        )
        * base
        / n
        - n
    )

    centred = [_SYMBOL_VALUES[encoding][symbol] - (base - 1) / 2 for symbol in token]
    products = [a * b for a, b in zip(centred, centred[1:])]
    runs_z = (2 * sum(product < 0 for product in products) - (n - 1)) / math.sqrt(n - 1)
    serial_z = sum(products) / ((base**2 - 1) / 12 * math.sqrt(n - 1))
    return [
        chi_squared_tail(symbol_chi2, base - 1),
        chi_squared_tail(class_chi2, len(classes) - 1),
        chi_squared_tail(runs_z**2, 1),
        chi_squared_tail(serial_z**2, 1),
    ]


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine the test p-values using Fisher's method. The result is approximately uniform for random tokens."""
    p_values = run_randomness_tests(token, encoding)
    return chi_squared_tail(
        -2 * sum(math.log(max(p, 1e-300)) for p in p_values), 2 * len(p_values)
    )
