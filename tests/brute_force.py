"""Brute-force dense reference implementations for the approximate and ML jobs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow.parquet as pq


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def natural(name: str) -> tuple:
    """Return the natural sort key for a name."""
    parts = re.split("([0-9]+)", name.lower())
    parts[1::2] = map(int, parts[1::2])
    return parts, name


class DenseIndex:
    """A dense matrix of L2-normalised TF-IDF document vectors."""

    def __init__(self, texts: Mapping[str, str | None]):
        tokenized = {
            name: (text or "").lower().split() for name, text in sorted(texts.items())
        }
        self.words = {name: words for name, words in tokenized.items() if words}
        self.names = list(self.words)
        self.row = {name: i for i, name in enumerate(self.names)}
        self.df = Counter(term for words in self.words.values() for term in set(words))
        self.column = {term: i for i, term in enumerate(self.df)}
        self.matrix = np.array([self.vector(words) for words in self.words.values()])
        self.cosines = self.matrix @ self.matrix.T

    @classmethod
    def of_folder(cls, data_dir: str) -> DenseIndex:
        texts = {
            row["file_name"]: row["content"]
            for row in read_rows(data_dir, "corpus_files")
        }
        return cls(
            {n: t for n, t in texts.items() if n.endswith(".txt") and n[0] not in "._"}
        )

    def vector(self, words: Sequence[str]) -> np.ndarray:
        vector = np.zeros(len(self.df))
        for term, tf in Counter(word for word in words if word in self.df).items():
            idf = math.log10(len(self.words) / self.df[term])
            vector[self.column[term]] = (1 + math.log10(tf)) * idf
        return vector / (np.linalg.norm(vector) or 1)

    def scores(self, words: Sequence[str]) -> np.ndarray:
        vector = self.vector(words)
        nonzero_indices = np.flatnonzero(vector)
        return self.matrix[:, nonzero_indices] @ vector[nonzero_indices]

    def cosine(self, a: str, b: str) -> float:
        return self.cosines[self.row[a], self.row[b]]

    def cosines_to_centres(
        self, groups: Mapping[str, object]
    ) -> tuple[list, np.ndarray]:
        """Return the sorted group labels and each document's cosine similarity to each centroid."""
        labels = sorted(set(groups.values()))
        members = np.array(
            [[groups.get(name) == label for name in self.names] for label in labels]
        )
        centroids = members @ self.matrix
        norms = np.maximum(np.linalg.norm(centroids, axis=1), 1e-300)
        return labels, self.matrix @ centroids.T / norms


def make_topic_texts(n_topics: int, n_texts: int, seed: int = 3) -> dict[str, str]:
    """Generate texts ``<n>.txt`` on topic ``n % n_topics``, with topic words ``s<topic>w<k>``."""
    rng = random.Random(seed)

    def sample_word(topic: int) -> str:
        return (
            f"s{topic}w{rng.randrange(25)}"
            if rng.random() < 0.7
            else rng.choice("abcdef")
        )

    return {
        f"{n}.txt": " ".join(sample_word(n % n_topics) for _ in range(40))
        for n in range(n_texts)
    }
