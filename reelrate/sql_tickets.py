"""Hashes for random sampling in DuckDB SQL, which lacks XXH64 and wrapping arithmetic.

As in Spark's ``xxhash64``, a row's values are hashed in order, each seeded with the previous hash,
and nulls are skipped. Arithmetic uses unsigned 128-bit integers, truncated to 64 bits after every step.
"""

from __future__ import annotations

from collections.abc import Sequence

# The five primes of XXH64.
_P1, _P2, _P3, _P4, _P5 = (
    f"{prime}::UHUGEINT"
    for prime in (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    )
)
_UINT64_MODULUS = f"{2**64}::UHUGEINT"
_UINT64_MASK = f"{2**64 - 1}::UHUGEINT"


def _to_uint64(value: str) -> str:
    return f"(({value}) & {_UINT64_MASK})"


def _rotate_left(value: str, bits: int) -> str:
    """Rotate a 64-bit value left: multiply by 2^64 + 1 to concatenate two copies, then shift and mask."""
    return _to_uint64(f"({_to_uint64(value)} * {2**64 + 1}::UHUGEINT) >> {64 - bits}")


def _hash_round(state: str, value: str) -> str:
    return _to_uint64(f"{_rotate_left(f'{state} + {value} * {_P2}', 31)} * {_P1}")


def _take(n_bytes: int, state: str, value: str) -> str:
    """Mix a value of 8, 4 or 1 bytes into the hash state."""
    mixed, bits, factor = {
        8: (_hash_round("0", value), 27, f"{_P1} + {_P4}"),
        4: (f"{value} * {_P1}", 23, f"{_P2} + {_P3}"),
        1: (f"{value} * {_P5}", 11, _P1),
    }[n_bytes]
    return _to_uint64(f"{_rotate_left(f'xor({state}, {mixed})', bits)} * {factor}")


def _fold(values: str, step: str, initial_state: str) -> str:
    """Reduce ``values`` with ``step``, an expression that computes the next state from ``state`` and ``value``."""
    return f"list_reduce(({values})::UHUGEINT[], lambda state, value: {step}, {initial_state})"


def _avalanche(state: str) -> str:
    factor = f"CASE value WHEN 33 THEN {_P2} WHEN 29 THEN {_P3} ELSE 1::UHUGEINT END"
    return _fold(
        "[33, 29, 32]", _to_uint64(f"xor(state, state >> value) * {factor}"), state
    )


def _read_little_endian(offset: str, n_bytes: int) -> str:
    """Read the little-endian integer at a byte offset in the hex string column ``digits``."""
    hex_bytes = " || ".join(
        f"substr(digits, 2 * ({offset})::BIGINT + {2 * byte + 1}, 2)"
        for byte in reversed(range(n_bytes))
    )
    return f"('0x' || {hex_bytes})::UBIGINT::UHUGEINT"


def _hash_long_column(relation: str, column: str) -> str:
    value = f"{column}::BIT::UBIGINT::UHUGEINT"
    hashed = _avalanche(_take(8, f"ticket + {_P5} + 8", value))
    return f"(SELECT * REPLACE (coalesce({hashed}, ticket) AS ticket) FROM {relation})"


def _hash_string_column(relation: str, column: str) -> str:
    seed_offsets = f"{_P1} + {_P2}", _P2, "0", f"({_UINT64_MODULUS} - {_P1})"
    lanes = (
        _fold(
            f"range({8 * lane}, size // 32 * 32, 32)",
            _hash_round("state", _read_little_endian("value", 8)),
            _to_uint64(f"ticket + {seed_offset}"),
        )
        for lane, seed_offset in enumerate(seed_offsets)
    )
    lane_sum = " + ".join(
        _rotate_left(f"lanes[{lane}]", bits)
        for lane, bits in enumerate((1, 7, 12, 18), 1)
    )
    merged = _fold(
        "lanes",
        _to_uint64(f"xor(state, {_hash_round('0', 'value')}) * {_P1} + {_P4}"),
        _to_uint64(lane_sum),
    )
    state = _to_uint64(f"if(size < 32, ticket + {_P5}, {merged}) + size::UHUGEINT")
    for prev_chunk_size, chunk_size in ((32, 8), (8, 4), (4, 1)):
        offsets = f"range(size // {prev_chunk_size} * {prev_chunk_size}, size // {chunk_size} * {chunk_size}, {chunk_size})"
        state = _fold(
            offsets,
            _take(chunk_size, "state", _read_little_endian("value", chunk_size)),
            state,
        )
    return f"""(
        SELECT * EXCLUDE (digits, size, lanes) REPLACE (coalesce({_avalanche(state)}, ticket) AS ticket)
        FROM (SELECT *, [{", ".join(lanes)}] AS lanes
              FROM (SELECT *, hex(encode({column})) AS digits, strlen({column}) AS size FROM {relation})))"""


def with_sampling_hash(
    relation: str,
    seed: int,
    numeric_columns: Sequence[str],
    string_columns: Sequence[str] = (),
) -> str:
    """Add ``ticket``, a hash of the 64-bit numeric columns, the string columns and the row number among duplicates."""
    row_number = f"row_number() OVER (PARTITION BY {', '.join([*numeric_columns, *string_columns])})"
    relation = f"(SELECT *, {row_number} AS copy_number, {seed % 2**32}::UHUGEINT AS seed FROM {relation})"
    relation = f"(SELECT *, {_avalanche(_take(4, f'42 + {_P5} + 4', 'seed'))} AS ticket FROM {relation})"
    for column in numeric_columns:
        relation = _hash_long_column(relation, column)
    for column in string_columns:
        relation = _hash_string_column(relation, column)
    return f"(SELECT * REPLACE (ticket::UBIGINT::BIT::BIGINT AS ticket) FROM {_hash_long_column(relation, 'copy_number')})"
