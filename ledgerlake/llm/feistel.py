"""A keyed permutation of mixed-radix digit arrays, implemented as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.llm.expressions import let

PASSES = 10


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Bijectively map an array of digits, each below its radix, to another such array.

    Uses an alternating Feistel network whose halves are the even and odd positions. Each round shifts the digits
    of one half by offsets derived from the SHA-256 of the key and the other half, so it is exactly invertible.
    """
    rounds = reversed(range(PASSES)) if inverse else range(PASSES)
    sign = -1 if inverse else 1

    def run_rounds(bases: Column) -> Column:
        def apply_round(state: Column, round_index: Column) -> Column:
            def is_active(pos: Column) -> Column:
                return pos % 2 == round_index % 2

            def shift_active_half(digest: Column) -> Column:
                def shift_digit(digit: Column, pos: Column) -> Column:
                    offset = F.pmod(F.xxhash64(digest, pos), bases[pos])
                    return F.when(
                        is_active(pos), F.pmod(digit + sign * offset, bases[pos])
                    ).otherwise(digit)

                return F.transform(state, shift_digit)

            masked_state = F.transform(
                state,
                lambda digit, pos: F.when(is_active(pos), -bases[pos]).otherwise(digit),
            )
            return let(
                F.sha2(
                    F.concat_ws(":", key, round_index, masked_state.cast("string")), 256
                ),
                shift_active_half,
            )

        return F.aggregate(F.lit(list(rounds)), digits.cast("array<long>"), apply_round)

    return let(radices, run_rounds)
