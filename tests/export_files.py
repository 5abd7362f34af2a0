"""Write the basket_lines table as export text files, one per file_name."""

import os

import duckdb


def write_export_files(tables: str, dest) -> str:
    rows = duckdb.sql(
        f"SELECT file_name, line FROM read_parquet('{os.path.join(tables, 'basket_lines.parquet')}')"
        " ORDER BY file_name, line_no").fetchall()
    files: dict[str, list[str]] = {}
    for name, line in rows:
        files.setdefault(name, []).append(line)
    for name, lines in files.items():
        target = os.path.join(str(dest), name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    return str(dest)
