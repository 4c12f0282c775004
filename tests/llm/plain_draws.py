"""Reference implementations of the operators' seeded random draws, without Spark."""

from xxhash import xxh64_intdigest


def spark_hash(seed: int | None, *values: int | str | None) -> int:
    """Compute Spark's ``xxhash64`` of a 32-bit seed, then longs and strings. Nulls are skipped."""
    state = 42 if seed is None else xxh64_intdigest(seed.to_bytes(4, "little"), 42)
    for value in values:
        if isinstance(value, str):
            state = xxh64_intdigest(value.encode(), state)
        elif value is not None:
            state = xxh64_intdigest(value.to_bytes(8, "little", signed=True), state)
    return state - (state >> 63 << 64)


def uniform(seed: int, *values: int | str | None) -> float:
    return (spark_hash(seed, *values) % 2**64 >> 11) / 2**53
