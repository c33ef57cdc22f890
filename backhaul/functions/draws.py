"""Deterministic pseudorandom values generated by hashing a row key.

Unlike ``rand()``, the values don't depend on partitioning or row order, so task retries reproduce them exactly.
Different ``salt`` strings give independent values for the same row.
"""

from backhaul.functions.sql import literal


def random_bits(row_key: str, salt: str, seed: int) -> str:
    """Draw a uniform integer in [0, 2^62)."""
    return f"shiftrightunsigned(xxhash64({row_key}, {literal(salt)}, {seed}L), 2)"


def uniform_index(row_key: str, salt: str, seed: int, size) -> str:
    """Draw a uniform integer in [0, size)."""
    return f"({random_bits(row_key, salt, seed)} % {size})"


def uniform(row_key: str, salt: str, seed: int) -> str:
    """Draw a uniform double in [0, 1)."""
    return f"(shiftright({random_bits(row_key, salt, seed)}, 9) / {2 ** 53}D)"


def normal(row_key: str, salt: str, seed: int) -> str:
    """Draw a standard normal double using the Box-Muller transform."""
    radius = f"sqrt(-2 * ln(1 - {uniform(row_key, salt + ' radius', seed)}))"
    return f"({radius} * cos(2 * pi() * {uniform(row_key, salt + ' angle', seed)}))"
