"""Keyed permutations with no fixed points. The key is passed as a keyed hash object."""

from collections.abc import Sequence
from hashlib import blake2b

_PASSES = 4


def keyed_hash(hasher: blake2b, text: str) -> int:
    """Return a large integer hash that depends only on the key and the text."""
    state = hasher.copy()
    state.update(text.encode())
    return int.from_bytes(state.digest())


def next_in_cycle(value: str, pool: Sequence[str], hasher: blake2b) -> str:
    """Return the successor of ``value`` in ``pool`` sorted by keyed hash, wrapping around."""
    cycle = sorted(pool, key=lambda item: keyed_hash(hasher, item))
    return cycle[(cycle.index(value) + 1) % len(cycle)]


def permute(
    symbols: Sequence[str], alphabets: Sequence[Sequence[str]], hasher: blake2b
) -> list[str]:
    """Apply a format-preserving permutation that keeps each symbol within its alphabet.

    The input is encrypted, incremented and decrypted. All inputs therefore form a single cycle, so
    applying the permutation a second time does not restore the original.
    """
    radices = [len(alphabet) for alphabet in alphabets]
    digits = [alphabet.index(symbol) for symbol, alphabet in zip(symbols, alphabets)]
    for pass_idx in range(_PASSES):
        _shift(digits, radices, hasher, pass_idx, undo=False)
    for pos, radix in enumerate(radices):
        digits[pos] = (digits[pos] + 1) % radix
        if digits[pos]:
            break
    for pass_idx in reversed(range(_PASSES)):
        _shift(digits, radices, hasher, pass_idx, undo=True)
    return [alphabet[digit] for digit, alphabet in zip(digits, alphabets)]


def _shift(
    digits: list[int], radices: list[int], hasher: blake2b, pass_idx: int, undo: bool
) -> None:
    """Shift each digit in place by a hash of the preceding digits. Odd passes run right to left."""
    state = hasher.copy()
    state.update(f"{pass_idx}/{len(digits)}/".encode())
    for pos in range(len(digits))[:: -1 if pass_idx % 2 else 1]:
        digit = digits[pos]
        shift = int.from_bytes(state.digest()[:8])
        digits[pos] = (digit - shift if undo else digit + shift) % radices[pos]
        state.update((digits[pos] if undo else digit).to_bytes(4))
