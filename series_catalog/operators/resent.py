"""Delivered files that repeat the content of an earlier file, whatever their names.

A file's fingerprint combines the hashes of its lines, each taken with its line number.  The combination
doesn't depend on the order in which tasks read the lines, so a file may be split over any number of them.
Files with equal fingerprints are then compared line by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from series_catalog.session import freeze


def line_fingerprint() -> Column:
    """The hash of one line and its place in the file."""
    return F.xxhash64("line_no", "line")


def resent_files(lines: DataFrame, fingerprint: Column | None = None) -> DataFrame:
    """``file_name``, ``original_file``, ``arrived_at`` and ``n_lines`` of every file whose content an earlier file had.

    ``lines`` has file_name, line_no, line and arrived_at.  Earlier means a smaller arrived_at, then a smaller
    file_name; the original is the earliest file with that content.  Files of one line hold only a header and
    take no part.
    """
    content = F.bit_xor(line_fingerprint() if fingerprint is None else fingerprint).alias("content")
    files = lines.groupBy("file_name").agg(F.count("*").alias("n_lines"), F.min("arrived_at").alias("arrived_at"), content)
    open_files = freeze(files.where("n_lines > 1"))
    found = []
    while True:
        # Every turn settles the copies of one file in each group of equal fingerprints; others in a group share it by chance.
        groups = open_files.groupBy("n_lines", "content").agg(F.min(F.struct("arrived_at", "file_name"))["file_name"].alias("original_file"), F.count("*").alias("n"))
        pairs = open_files.join(groups.where("n > 1"), ["n_lines", "content"]).where("file_name <> original_file").drop("n")
        same = freeze(_with_equal_lines(lines, pairs))
        open_files = freeze(pairs.join(same, "file_name", "left_anti").drop("original_file"))
        found.append(same)
        if open_files.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _with_equal_lines(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    own = lines.select("file_name", "line_no", "line").join(pairs, "file_name")
    first = lines.select(F.col("file_name").alias("original_file"), "line_no", F.col("line").alias("first_line"))
    first = first.join(pairs.select("original_file").distinct(), "original_file", "left_semi")
    equal = own.join(first, ["original_file", "line_no"]).where("line = first_line")
    counts = equal.groupBy("file_name", "original_file", "arrived_at", "n_lines").agg(F.count("*").alias("n_equal"))
    return counts.where("n_equal = n_lines").drop("n_equal")
