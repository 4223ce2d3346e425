"""Keyed permutations over arbitrary finite integer domains (Black and Rogaway, CT-RSA 2002)."""

import hashlib
import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_NUM_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A tweakable Feistel cipher over integer ranges. Set ``inverse`` to decrypt."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Apply the permutation selected by ``tweak`` to a value in ``[0, domain_size)``.

        The Feistel network permutes a domain rounded up to a perfect square, and uses cycle walking
        to bring the result back into range.
        """
        modulus = math.isqrt(domain_size - 1) + 1
        num_bytes = modulus.bit_length() // 8 + 1
        subkey = hmac.digest(self.key, f"{tweak}:{domain_size:x}".encode(), "sha256")

        def round_function(round_index: int, half: int) -> int:
            message = subkey + bytes([round_index]) + half.to_bytes(num_bytes)
            return int.from_bytes(hashlib.shake_256(message).digest(num_bytes + 16))

        while True:
            left, right = divmod(value, modulus)
            for round_index in range(_NUM_ROUNDS):
                if self.inverse:
                    left, right = (
                        right - round_function(_NUM_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < domain_size:
                return value

    def permute_fields(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute fields jointly by encoding them as one mixed-radix integer over their domains."""
        encoded = 0
        for value, domain in zip(values, domains, strict=True):
            encoded = encoded * len(domain) + domain.index(value)
        encoded = self.permute(encoded, math.prod(map(len, domains)), tweak)
        fields = []
        for domain in reversed(domains):
            encoded, index = divmod(encoded, len(domain))
            fields.append(domain[index])
        return fields[::-1]
