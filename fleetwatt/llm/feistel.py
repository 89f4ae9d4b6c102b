"""Keyed permutations over an integer range of any size.

Uses cycle walking: a Feistel network of the smallest sufficient bit width is reapplied until the result is in range
(Black and Rogaway, "Ciphers with arbitrary finite domains", 2002). This is not a certified cipher.
"""

import hashlib

ROUNDS = 10


class Feistel:
    """A family of permutations keyed by ``secret``. Set ``backwards`` to get the inverse permutations."""

    def __init__(self, secret: str, backwards: bool = False):
        if not secret:
            raise ValueError("the secret must not be empty")
        self._key = hashlib.sha256(secret.encode()).digest()
        self._rounds = range(ROUNDS)[::-1] if backwards else range(ROUNDS)

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within ``[0, size)``. Each ``tweak`` selects an independent permutation."""
        if not 0 <= value < size:
            raise ValueError("the value is outside the range that is permuted")
        half_bits = (size.bit_length() + 1) // 2
        n_bytes = (half_bits + 7) // 8
        mask = (1 << half_bits) - 1
        context = self._key + f"{tweak}:{size:x}:".encode()
        halves = [value >> half_bits, value & mask]
        while True:
            for round_index in self._rounds:
                side = round_index % 2
                round_hash = hashlib.shake_256(
                    context + bytes([round_index]) + halves[1 - side].to_bytes(n_bytes)
                )
                halves[side] ^= int.from_bytes(round_hash.digest(n_bytes)) & mask
            if (value := halves[0] << half_bits | halves[1]) < size:
                return value
