"""Saved answers of an API as a fetch function.

A run can be repeated from what the API answered, without the API: the answers are
dealt to small files by url, and each request reads the file that would hold its url.
"""

from __future__ import annotations

import zlib

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Answers in a file, on average.
IN_A_FILE = 200


class StoredAnswers:
    """Gives ``(status, body)`` as stored for exactly that url, or raises ``LookupError``."""

    def __init__(self, path: str, files: int):
        self.path, self.files = path, files

    def __call__(self, url: str) -> tuple[int | None, str | None]:
        folder = f"{self.path}/file={zlib.crc32(url.encode()) % self.files}"
        system, inside = fs.FileSystem.from_uri(folder) if ":" in folder.split("/")[0] else (fs.LocalFileSystem(), folder)
        for part in system.get_file_info(fs.FileSelector(inside, allow_not_found=True)):
            if part.path.endswith(".parquet"):
                table = pq.ParquetFile(system.open_input_file(part.path)).read()
                for row in table.filter(pc.equal(table["url"], url)).to_pylist():
                    return row["status"], row["body"]
        raise LookupError(url)


def store_answers(answers: DataFrame, path: str) -> StoredAnswers:
    """Write ``(url, status, body)`` rows, one per url, to the shared folder ``path``."""
    files = 1 + answers.count() // IN_A_FILE
    (answers.select("url", "status", "body", (F.crc32("url") % files).alias("file"))
     .repartition("file").write.partitionBy("file").parquet(path))
    return StoredAnswers(path, files)
