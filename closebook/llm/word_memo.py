"""A size-bounded cache of values computed from words."""

from collections.abc import Callable

import pyarrow as pa


class WordCache:
    """Memoizes ``compute``, calling it only for distinct words that are not already cached.

    When full, it evicts the newest entries, since frequent words tend to be cached first.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        max_words: int = 800_000,
        max_bytes: int = 48 << 20,
    ) -> None:
        self._compute = compute
        self._max_words = max_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._values = compute(self._words)

    def look_up(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the array of cached values and each word's index into it."""
        while self._is_full():
            num_retained = len(self._words) * 3 // 4
            self._words, self._values = (
                self._words[:num_retained],
                self._values[:num_retained],
            )
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._values = pa.concat_arrays(
            [self._values, self._compute(encoded.dictionary[num_cached:])]
        )
        self._words = encoded.dictionary
        return self._values, encoded.indices[num_cached:]

    def _is_full(self) -> bool:
        total_bytes = self._words.nbytes + self._values.nbytes
        return len(self._words) > self._max_words or total_bytes > self._max_bytes
