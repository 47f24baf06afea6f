"""Row hashes for comparing wide rows without shuffling every column."""

from collections.abc import Sequence


def fingerprint(expressions: Sequence[str]) -> str:
    """Compute a null-safe 128-bit row hash. Null equals null and differs from any other value.

    The probability of any collision among a trillion distinct rows is about 1e-15.
    """
    # xxhash64 skips nulls, so include a null indicator for each value.
    hash_inputs = ", ".join(f"{expr} IS NULL, {expr}" for expr in expressions)
    return f"struct(xxhash64(1L, {hash_inputs}) AS high, xxhash64(2L, {hash_inputs}) AS low)"
