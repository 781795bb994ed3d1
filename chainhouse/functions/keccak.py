"""Keccak-256 for short messages. Neither Spark nor the JVM provides it, and SHA3-256 uses different padding.

The permutation follows FIPS 202 and is vectorised over each Arrow batch, with one NumPy array per lane.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_BYTES = 136
DIGEST_BYTES = 32

_NUM_ROUNDS = 24

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def keccak256(message: Column) -> Column:
    """Compute the Keccak-256 digest of a binary column, preserving nulls. Values must be shorter than 136 bytes."""
    return F.pandas_udf(_compute_digests, "binary")(message)


def _compute_digests(messages: pd.Series) -> pd.Series:
    non_null = messages.dropna()
    if any(len(message) >= RATE_BYTES for message in non_null):
        raise ValueError(f"Messages must be shorter than {RATE_BYTES} bytes")
    padded = b"".join((message + b"\x01").ljust(200, b"\x00") for message in non_null)
    states = np.frombuffer(padded, dtype=np.uint8).reshape(-1, 200).copy()
    states[:, RATE_BYTES - 1] |= 0x80

    lanes = _permute(
        np.ascontiguousarray(states.view("<u8").T).reshape(5, 5, len(non_null))
    )
    digests = np.ascontiguousarray(lanes[0, : DIGEST_BYTES // 8].T)
    result = pd.Series(
        [digest.tobytes() for digest in digests], index=non_null.index, dtype=object
    )
    return result.reindex(messages.index)


def _permute(lanes: np.ndarray) -> np.ndarray:
    """Apply Keccak-f[1600] to states indexed as [y, x, message]."""
    lfsr = 1
    for _ in range(_NUM_ROUNDS):
        # Theta.
        parity = np.bitwise_xor.reduce(lanes, axis=0)
        lanes ^= np.roll(parity, 1, axis=0) ^ _rotate_left(
            np.roll(parity, -1, axis=0), 1
        )
        # Rho and pi.
        permuted = lanes.copy()
        x, y = 1, 0
        for step in range(1, 25):
            permuted[(2 * x + 3 * y) % 5, y] = _rotate_left(
                lanes[y, x], step * (step + 1) // 2 % 64
            )
            x, y = y, (2 * x + 3 * y) % 5
        # Chi.
        lanes = permuted ^ (
            ~np.roll(permuted, -1, axis=1) & np.roll(permuted, -2, axis=1)
        )
        # Iota, with the round constant generated by the standard's linear-feedback shift register (LFSR).
        round_constant = 0
        for bit in range(7):
            round_constant |= (lfsr & 1) << (2**bit - 1)
            lfsr = (lfsr << 1) ^ (0x171 if lfsr & 0x80 else 0)
        lanes[0, 0] ^= np.uint64(round_constant)
    return lanes


def _rotate_left(lanes: np.ndarray, bits: int) -> np.ndarray:
    return (lanes << np.uint64(bits)) | (lanes >> np.uint64(64 - bits))
