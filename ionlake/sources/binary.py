"""Binary PF2 peak files.

A PF2 run is a data file ``<run>.pf2`` with an index ``<run>.pf2idx``. The index is a sequence
of little-endian int32 pairs ``(scan, offset)``; the record at ``offset`` in the data file is
int32 scan, int32 n, then n pairs of float64 ``(m/z, intensity)``.

The reader lists the (small) index files with Spark's ``binaryFile`` source, turns them into
one row per scan, spreads those rows over tasks by hash, and lets each task read only the byte
ranges of its own records. No task ever holds a whole data file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ionlake.sources.text import raw_name

INDEX_SUFFIX = ".pf2idx"
DATA_SUFFIX = ".pf2"
PEAK_SCHEMA = "data_path string, scan int, mz double, intensity double"
INDEX_SCHEMA = "data_path string, scan int, offset long"


def _open(path: str):
    """An open input file for a Hadoop-style path (local ``file:`` paths or any URI pyarrow
    supports)."""
    from pyarrow import fs

    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return fs.LocalFileSystem().open_input_file(local)
    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _decode_index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            pairs = np.frombuffer(bytes(content), dtype="<i4")
            pairs = pairs[: len(pairs) // 2 * 2].reshape(-1, 2)
            data_path = path[: -len(INDEX_SUFFIX)] + DATA_SUFFIX
            out.append(pd.DataFrame({"data_path": data_path, "scan": pairs[:, 0].astype("int32"),
                                     "offset": pairs[:, 1].astype("int64")}))
        yield pd.concat(out) if out else pd.DataFrame({"data_path": [], "scan": [], "offset": []})


def _read_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for data_path, group in pdf.groupby("data_path"):
            f = _open(data_path)
            try:
                for scan, offset in zip(group["scan"], group["offset"]):
                    head = np.frombuffer(f.read_at(8, int(offset)), dtype="<i4")
                    n = int(head[1])
                    values = np.frombuffer(f.read_at(16 * n, int(offset) + 8), dtype="<f8").reshape(-1, 2)
                    out.append(pd.DataFrame({"data_path": data_path, "scan": np.int32(head[0]),
                                             "mz": values[:, 0], "intensity": values[:, 1]}))
            finally:
                f.close()
        if out:
            yield pd.concat(out)


def read_pf2_peaks(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """All peaks of the PF2 runs under ``path`` as ``raw_name, scan, mz, intensity``.

    ``partitions`` sets how many tasks read records (default: the session's shuffle
    partitions)."""
    index = spark.read.format("binaryFile").option("pathGlobFilter", "*" + INDEX_SUFFIX).load(path)
    scans = index.select("path", "content").mapInPandas(_decode_index, INDEX_SCHEMA)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    peaks = scans.repartition(n, "data_path", "scan").mapInPandas(_read_records, PEAK_SCHEMA)
    file_name = F.regexp_extract("data_path", r"([^/]*)$", 1)
    return peaks.select(raw_name(file_name).alias("raw_name"), "scan", "mz", "intensity")


def decode_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Peaks of (raw_name, data, index) rows, a few scans at a time."""
    for pdf in batches:
        for run, data, index in zip(pdf["raw_name"], pdf["data"], pdf["index"]):
            data, pairs = bytes(data), np.frombuffer(bytes(index)[: len(index) // 8 * 8], "<i4").reshape(-1, 2)
            frames, rows = [], 0
            for scan, offset in dict(pairs.tolist()).items():  # the last entry of a scan counts
                if not 0 <= offset <= len(data) - 8:
                    continue
                n = int.from_bytes(data[offset + 4 : offset + 8], "little", signed=True)
                if n <= 0 or offset + 8 + 16 * n > len(data):
                    continue
                peaks = np.frombuffer(data, "<f8", 2 * n, offset + 8).reshape(-1, 2)
                frames.append(pd.DataFrame({"raw_name": run, "scan": np.int32(scan), "mz": peaks[:, 0], "intensity": peaks[:, 1]}))
                rows += n
                if rows > 50_000:
                    yield pd.concat(frames)
                    frames, rows = [], 0
            if frames:
                yield pd.concat(frames)


def read_pf2_table(files: DataFrame) -> DataFrame:
    """All indexed peaks of PF2 runs held in a table of ``file_name, content``, as ``raw_name, scan,
    mz, intensity``. A file without its partner and an entry without a whole record give no rows."""
    def part(suffix: str, name: str) -> DataFrame:
        run = F.regexp_extract("file_name", f"^(.*)\\{suffix}$", 1)
        return files.where(F.col("file_name").endswith(suffix)).select(run.alias("run"), F.col("content").alias(name))

    runs = part(DATA_SUFFIX, "data").join(part(INDEX_SUFFIX, "index"), "run")
    named = runs.select(raw_name(F.concat("run", F.lit(DATA_SUFFIX))).alias("raw_name"), "data", "index")
    return named.mapInPandas(decode_runs, "raw_name string, scan int, mz double, intensity double")
