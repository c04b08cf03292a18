"""A keyed permutation of short sequences of numbers that keeps each within its own range. Built-in functions only.

It is an alternating Feistel network in mixed radix (Black and Rogaway, "Ciphers with Arbitrary Finite Domains").
Each round shifts the symbols at even or at odd places by amounts that SHA-256 derives from the key and the others.
"""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    conv,
    left,
    lit,
    pmod,
    sha2,
    struct,
    transform,
    when,
)

from ratemill.functions.binding import let

ROUNDS = 10


def symbol(value: Column, low: Column | int, size: Column | int) -> Column:
    """A number that is one of the `size` values from `low` on."""
    fields = {"digit": value - low, "low": lit(low), "size": lit(size)}
    return struct(
        *(content.cast("long").alias(name) for name, content in fields.items())
    )


@dataclass(frozen=True)
class FeistelCipher:
    """The permutation of a secret, or its inverse. Query plans show a hash of the secret, which is as sensitive."""

    secret: str = field(repr=False)
    inverse: bool = False

    def __post_init__(self):
        if not self.secret:
            raise ValueError("The secret must not be empty.")

    def __call__(self, symbols: Column, domain: str) -> Column:
        """The permuted values of an array of `symbol`. Each domain has a permutation of its own."""
        key = hashlib.sha256(f"{domain}\0{self.secret}".encode()).hexdigest()
        rounds, sign = (range(ROUNDS)[::-1], -1) if self.inverse else (range(ROUNDS), 1)

        def one_round(state: Column, number: Column) -> Column:
            def moves(place: Column) -> Column:
                return (place + number) % 2 == 0

            def shifted(seed: Column, current: Column, place: Column) -> Column:
                amount = conv(
                    left(sha2(concat_ws("|", seed, place), 256), lit(14)), 16, 10
                ).cast("long")
                digit = pmod(current["digit"] + sign * amount, current["size"])
                return when(moves(place), current.withField("digit", digit)).otherwise(
                    current
                )

            resting = transform(
                state,
                lambda current, place: when(
                    ~moves(place), current["digit"].cast("string")
                ),
            )
            seed = concat_ws("|", lit(key), number, array_join(resting, ",", "_"))
            return let(
                seed,
                lambda bound: transform(
                    state, lambda current, place: shifted(bound, current, place)
                ),
            )

        permuted = aggregate(lit(list(rounds)), symbols, one_round)
        return transform(permuted, lambda current: current["low"] + current["digit"])
