"""Licences of files from notices in their text and from licence files above them.

Every line is compared with templates of licence notices by the cosine of sparse
TF-IDF vectors.  A file's own notice counts first.  A file without one inherits
the licence of the nearest folder above it that holds a licence file, such as
``LICENSE`` or ``COPYING``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Short notices by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0.",
}
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)(\.[a-z]+)?$"
THRESHOLD = 0.8

_TERM = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")


def _terms(line: str) -> Counter[str]:
    return Counter(_TERM.findall(line.lower()))


def document_frequencies(files: DataFrame, templates: Mapping[str, str]) -> tuple[int, dict[str, int]]:
    """Number of texts, and in how many each word of the templates stands."""
    vocabulary = sorted({t for text in templates.values() for t in _terms(text)})

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = frozenset(vocabulary), Counter()
        for part in parts:
            seen[""] += part.num_rows
            for text in part.column("text").to_pylist():
                seen.update(known.intersection(_TERM.findall((text or "").lower())))
        yield pa.RecordBatch.from_pydict({"term": list(seen), "n": pa.array(seen.values(), pa.int64())})

    rows = files.select("text").mapInArrow(batches, "term string, n long").groupBy("term").agg(F.sum("n")).collect()
    found = dict(map(tuple, rows))
    return found.pop("", 0), found


class Matcher:
    """Finds the template nearest to a line."""

    def __init__(self, templates: Mapping[str, str], n_texts: int, frequencies: Mapping[str, int]):
        self.unseen = math.log(1 + n_texts) + 1
        self.idf = {
            t: math.log((1 + n_texts) / (1 + frequencies.get(t, 0))) + 1 for x in templates.values() for t in _terms(x)
        }
        self.vectors = {name: self.vector(_terms(text)) for name, text in sorted(templates.items())}
        # A line without the rarest words of all templates is far from each.
        rare = {max(v, key=lambda t: (v[t], t)) for v in self.vectors.values()} | {"license", "licensed", "licence"}
        self.likely = re.compile("|".join(map(re.escape, sorted(rare))), re.IGNORECASE)

    def vector(self, terms: Counter[str]) -> dict[str, float]:
        weights = {t: n * self.idf.get(t, self.unseen) for t, n in terms.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()}

    def best(self, text: str) -> tuple[str | None, float]:
        """The nearest template to any line of a text; of ties the first by name."""
        name, cosine = None, 0.0
        for line in text.split("\n"):
            own = self.vector(_terms(line)) if self.likely.search(line) else {}
            for candidate, vector in self.vectors.items() if own else ():
                near = sum(w * own.get(t, 0.0) for t, w in vector.items())
                if near > cosine + 1e-9:
                    name, cosine = candidate, near
        return name, cosine


def notices(files: DataFrame, templates: Mapping[str, str] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """``path``, ``notice`` (NULL if no template reaches ``threshold``) and its
    ``cosine`` for each file."""
    matcher = files.sparkSession.sparkContext.broadcast(Matcher(templates, *document_frequencies(files, templates)))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [matcher.value.best(text or "") for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "path": part.column("path"),
                    "notice": pa.array([name if c >= threshold else None for name, c in found], pa.string()),
                    "cosine": pa.array([c for _, c in found], pa.float64()),
                }
            )

    return files.select("path", "text").mapInArrow(batches, "path string, notice string, cosine double")


def folder(path: Column) -> Column:
    """The folder of a path; an empty string at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan(files: DataFrame, templates: Mapping[str, str] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """The licence of every file.

    ``files`` has ``path`` (parts separated by ``/``) and ``text``.  Returns
    ``path``, ``license``, ``basis`` (``notice``, ``folder``, or NULL for none),
    ``cosine`` and ``license_folder``, the folder it was inherited from.  A NULL
    path has no folder; a NULL text has no notice.  Of several licence files in
    a folder the first by name and licence counts.
    """
    found = notices(files, templates, threshold).checkpoint()
    name = F.regexp_extract("path", r"[^/]*$", 0)
    licensed = (
        found.filter(F.col("notice").isNotNull() & name.rlike(LICENSE_FILE))
        .groupBy(folder(F.col("path")).alias("above"))
        .agg(F.min(F.struct("path", "notice")).alias("first"))
        .select("above", F.col("first.notice").alias("inherited"))
    )
    open_folders = found.filter("notice is null and path is not null").select(folder(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = (
        open_folders.withColumn("above", F.explode(F.array_distinct(above)))
        .join(licensed, "above")
        .groupBy("folder")
        .agg(F.max_by(F.struct("above", "inherited"), F.length("above")).alias("from"))
    )
    own = F.col("notice").isNotNull()
    return (
        found.withColumn("folder", F.when(~own, folder(F.col("path"))))
        .join(nearest, "folder", "left")
        .select(
            "path",
            F.coalesce("notice", "from.inherited").alias("license"),
            F.when(own, "notice").when(F.col("from").isNotNull(), "folder").alias("basis"),
            "cosine",
            F.col("from.above").alias("license_folder"),
        )
    )
