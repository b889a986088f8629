"""SuperMinHash signatures of many sets at once.

Each element visits the parts of a signature in an order of its own, a
permutation, and leaves in the j-th one j plus a random fraction; each part
keeps the smallest. So an element's values are spread evenly over the parts,
which makes the estimate steadier than independent hashes do. A set is finished
once no later visit can lower any of its parts, for large sets after the first.
"""

from __future__ import annotations

import numpy as np

from ledgerloom.llm.words import mix

PARTS = 128  # a power of two, so that an odd step visits every part
_VISIT = 57  # bits of the random fraction below the number of the visit


def super_minhash(elements: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A row of ``PARTS`` numbers for each set; equal numbers occur as often as the sets' similarity.

    Set i holds ``elements[begins[i]:begins[i + 1]]``, 64-bit hashes; repeats
    don't matter. An empty set gets the largest number everywhere.
    """
    count = np.diff(begins)
    signature = np.full(len(count) * PARTS, 2**64 - 1, dtype=np.uint64)
    rows = np.repeat(np.arange(len(count)), count)
    order = mix(elements ^ np.uint64(0x5851F42D4C957F2D))
    step, offset = (order >> np.uint64(7) | np.uint64(1)), order >> np.uint64(20)
    for visit in range(PARTS):
        part = (offset + step * np.uint64(visit)) & np.uint64(PARTS - 1)
        value = mix(elements + np.uint64(visit)) >> np.uint64(64 - _VISIT) | np.uint64(visit << _VISIT)
        np.minimum.at(signature, rows * PARTS + part.astype(np.int64), value)
        most = signature.reshape(-1, PARTS).max(axis=1) >> np.uint64(_VISIT)
        open_ = most[rows] > visit
        if not open_.any():
            break
        rows, elements, step, offset = rows[open_], elements[open_], step[open_], offset[open_]
    return signature.reshape(-1, PARTS)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One number per band of ``rows`` parts; two sets share it if they agree on the whole band."""
    bands = signature.shape[1] // rows
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), bands)).copy()
    for i in range(rows):
        keys = mix(keys + signature[:, i : bands * rows : rows])
    return keys
