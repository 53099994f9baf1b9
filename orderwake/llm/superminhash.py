"""Word shingles and their SuperMinHash signatures (Ertl, 2017), for a batch of texts."""

from itertools import pairwise

import numpy as np

from orderwake.llm.batches import GOLDEN_GAMMA, TextBuffer, WordSpans, mix64

_UNSET = np.iinfo(np.uint64).max


def build_shingle_sets(texts: list[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the distinct 64-bit hashes of each text's word shingles, after ASCII lowercasing.

    A text with fewer than `shingle_size` words has one shingle, and a text with no words has none.
    """
    words = WordSpans(TextBuffer([text.lower() for text in texts]))
    # Zero-pad each text so that short texts still produce a full shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], shingle_size), 0)
    shingles = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        shingles = shingles * GOLDEN_GAMMA + padded[offset : offset + len(shingles)]

    shingle_sets = []
    for text_idx, (first, stop) in enumerate(pairwise(words.bounds.tolist())):
        start = first + text_idx * shingle_size
        count = max(stop - first - shingle_size + 1, min(stop - first, 1))
        sorted_hashes = np.sort(shingles[start : start + count])
        shingle_sets.append(
            np.append(
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            )
        )
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray], n_slots: int) -> np.ndarray:
    """Compute `n_slots` signature values per set. Slot match probability equals Jaccard similarity.

    Each element draws its own permutation of the slots and generates a value in [r, r + 1) for its
    r-th slot; each slot keeps the minimum. One element rarely sets multiple slots, which reduces
    variance. A set exits early once all its slots are filled, since later ranks cannot lower them.
    """
    signatures = np.full((len(shingle_sets), n_slots), _UNSET)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    active_sets = np.flatnonzero(sizes)
    rng_state = mix64(np.concatenate(shingle_sets))
    row_offsets = np.repeat(active_sets * n_slots, sizes[active_sets])

    permutations = perm_offsets = None
    for rank in range(n_slots):
        rng_state += GOLDEN_GAMMA
        random_bits = mix64(rng_state)
        slot = swap_idx = rank + ((random_bits >> 32) * (n_slots - rank) >> 32).view(
            np.int64
        )
        if rank:
            slot = permutations[perm_offsets + swap_idx]
        np.minimum.at(
            signatures.reshape(-1),
            row_offsets + slot,
            random_bits & 0xFFFFFFFF | rank << 32,
        )

        has_empty_slots = signatures[active_sets].max(axis=1) == _UNSET
        if not has_empty_slots.all():
            active_mask = np.repeat(has_empty_slots, sizes[active_sets])
            active_sets = active_sets[has_empty_slots]
            rng_state = rng_state[active_mask]
            row_offsets = row_offsets[active_mask]
            swap_idx = swap_idx[active_mask]
            perm_offsets = perm_offsets[active_mask] if rank else None
        if not len(active_sets):
            break
        if not rank:
            # Large sets have already finished, so permutations are allocated only for small ones.
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(rng_state)
            )
            perm_offsets = np.arange(len(rng_state)) * n_slots
        permutations[perm_offsets + swap_idx] = permutations[perm_offsets + rank]
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into `n_bands` equal LSH bands and hash each band with its index."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)
