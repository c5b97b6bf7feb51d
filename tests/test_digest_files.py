"""Trees of digest files with damage: the files are deliberately corrupted for these tests."""

from __future__ import annotations

from pathlib import Path

from gridqc.sources import tables


def test_damaged_files_are_named_and_the_others_read(spark, small_dir, tmp_path):
    digests = tables.day_digests(spark, small_dir)
    root = tmp_path / "digests"
    for day in ("a", "b/c", "b/d", "e f"):
        digests.coalesce(1).write.option("compression", "none").parquet(str(root / day))
    whole = digests.count()
    part = {day: next((root / day).glob("*.parquet")) for day in ("a", "b/c", "b/d", "e f")}

    def rewrite(file: Path, data: bytes) -> None:
        file.write_bytes(data)
        file.with_name(f".{file.name}.crc").unlink()

    content = part["a"].read_bytes()
    rewrite(part["a"], content[:len(content) // 2])
    rewrite(part["b/d"], content[:4] + b"\xff" * (len(content) // 2) + content[4 + len(content) // 2:])

    got = {Path(r.file.replace("%20", " ")): r for r in
           tables.digest_file_report(spark, f"file://{root}", digests.schema).collect()}
    of = lambda day: next(r for f, r in got.items() if f.name == part[day].name)
    assert len(got) == 4
    assert (of("a").status, of("a").n_rows, of("a").bytes) == ("unreadable", 0, len(content) // 2)
    assert of("b/d").status in ("unreadable", "partial") and of("b/d").n_rows == whole > of("b/d").n_read
    assert of("b/c").status == of("e f").status == "ok" and of("b/c").n_read == whole
    assert of("b/c").fingerprint == of("e f").fingerprint
    read = tables.read_digest_files(spark, f"file://{root}", digests.schema).select("digest_path", "centroids").collect()
    assert len(read) == 2 * whole + of("b/d").n_read
