"""URL filters: a sorted array of 64-bit digests, memory-mapped and searched for whole batches.

A rule is a host with a path prefix, such as ``example.net/en/``; it fits the host and its
subdomains, and the longest rule that fits wins. URLs that no rule fits are blocked if a word
of their host name is listed. Rules and words share one file: sorted xxhash64 digests, then the
strings. Each executor fetches the file once, and its Python processes map it. A digest found by
binary search counts only if the stored string is the same.

Defined cases: a NULL URL, or one without ``://``, has an empty host and path and is allowed;
repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from binledger.session import scratch_path

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words of host names that mark unwanted sites.
WORDS = (
    "ad ads adult advert banner bet bets betting casino cheap dating escort gambling loan loans lottery "
    "pharma pills poker porn sex slots spam tracker viagra xxx"
).split()
VERDICTS = ("allow", "block", "word")


def _digests(strings: Iterable[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(s) for s in strings), np.uint64)


class DigestArray:
    """Strings with a small number each, looked up in a memory-mapped file."""

    def __init__(self, path: str):
        n = int(np.memmap(path, "<u8", "r", shape=(1,))[0])
        self.keys = np.memmap(path, "<u8", "r", 8, (n,))
        self.ends = np.memmap(path, "<u8", "r", 8 + 8 * n, (n,))
        self.values = np.memmap(path, "u1", "r", 8 + 16 * n, (n,))
        self.text = np.memmap(path, "u1", "r", 8 + 17 * n)

    @staticmethod
    def content(entries: dict[str, int]) -> bytes:
        strings = list(entries)
        keys = _digests(strings)
        order = np.argsort(keys, kind="stable")
        raw = [strings[i].encode() for i in order]
        ends = np.cumsum([len(x) for x in raw], dtype="<u8")
        values = np.array([entries[strings[i]] for i in order], "u1")
        head = np.array([len(raw)], "<u8").tobytes()
        return head + keys[order].astype("<u8").tobytes() + ends.tobytes() + values.tobytes() + b"".join(raw) + b"\0"

    def find(self, strings: list[str]) -> np.ndarray:
        """The number stored with each string, or -1."""
        out = np.full(len(strings), -1, np.int16)
        digests = _digests(strings)
        at = np.searchsorted(self.keys, digests)
        hit = np.flatnonzero(at < len(self.keys))
        for i in hit[self.keys[at[hit]] == digests[hit]]:
            k = at[i]
            while k < len(self.keys) and self.keys[k] == digests[i]:  # different strings may share a digest
                start = int(self.ends[k - 1]) if k else 0
                if bytes(self.text[start : int(self.ends[k])]) == strings[i].encode():
                    out[i] = self.values[k]
                    break
                k += 1
        return out


def split_url(url: str | None) -> tuple[str, str]:
    """(host with A-Z in lower case, path)."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    path = rest[end:]
    stop = min((i for i in map(path.find, "?#") if i >= 0), default=len(path))
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end]), path[:stop]


def share_file(spark: SparkSession, content: bytes, name: str) -> str:
    """Write a file below the checkpoint folder and have Spark bring it to every executor; returns its name there."""
    path = scratch_path(spark, name)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(jvm_path)
    out.write(content)
    out.close()
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def judge(pages: DataFrame, rules: dict[str, str] | None = None, words: Iterable[str] = WORDS) -> DataFrame:
    """Per page: page_id, host, path, rule (NULL if none fits) and verdict."""
    rules = RULES if rules is None else rules
    entries = {rule: VERDICTS.index(verdict) for rule, verdict in rules.items()} | {f" {w}": 2 for w in words}
    name = share_file(pages.sparkSession, DigestArray.content(entries), "url-digests")
    prefixes = sorted({len(r) - r.index("/") for r in rules}, reverse=True)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestArray(SparkFiles.get(name))
        for batch in batches:
            urls = [split_url(u) for u in batch["url"].to_pylist()]
            probes, owner = [], []
            for i, (host, path) in enumerate(urls):
                labels = host.split(".")
                ends = [path[:n] for n in prefixes if len(path) >= n]
                own = [".".join(labels[k:]) + end for k in range(len(labels)) for end in ends]
                own += [f" {w}" for w in set(host.replace("-", ".").split("."))]
                probes += own
                owner += [i] * len(own)
            rule, verdict = [None] * len(urls), ["allow"] * len(urls)
            found = index.find(probes)
            for j in np.flatnonzero(found >= 0):
                i, probe = owner[j], probes[j]
                if found[j] == 2:
                    verdict[i] = "block" if rule[i] is None else verdict[i]
                elif rule[i] is None or len(probe) > len(rule[i]):  # of equally long rules, the longer host comes first
                    rule[i], verdict[i] = probe, VERDICTS[found[j]]
            yield pa.record_batch(
                [batch["page_id"], pa.array([h for h, _ in urls], pa.string()), pa.array([p for _, p in urls], pa.string()), pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    out = f"page_id {pages.schema['page_id'].dataType.simpleString()}, host string, path string, rule string, verdict string"
    return pages.select("page_id", "url").mapInArrow(judged, out)
