"""Small input tables built by the tests themselves."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from demolens.functions.brackets import BRACKETS

UTC = dt.timezone.utc

OBS_SCHEMA = "uid bigint, bundle string, age int, country string, seen_at timestamp, loaded_at timestamp, batch_id string"
SCORES_SCHEMA = "uid bigint, period date, attribute string, label string, score double, model string, scored_at timestamp"
PANEL_SCHEMA = "uid bigint, gender string, age int, country string, matched_at timestamp"
PROFILE_SCHEMA = "uid bigint, attribute string, label string, source string, period date, published_at timestamp"
LINES_SCHEMA = "file_name string, line_no bigint, line string"


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def report_line(name: str, cnt, f: float, fshares, mshares, app_id: str = "0") -> str:
    """One report line: app_id, segment, count, f, m, six female and six male shares."""
    m = round(1.0 - f, 6)
    fields = [app_id, name, str(cnt), f"{f:.6f}", f"{m:.6f}"]
    fields += [f"{x:.6f}" if isinstance(x, float) else str(x) for x in fshares]
    fields += [f"{x:.6f}" if isinstance(x, float) else str(x) for x in mshares]
    return "\t".join(fields)


def same_mix(name: str, cnt, shares, f: float = 0.5, file_name: str = "acc_check_251231.tsv"):
    """A report row whose women and men share one age mix (so p_B = share_B)."""
    return (file_name, report_line(name, cnt, f, shares, shares))


def lines_table(rows) -> list[tuple]:
    """(file_name, line) pairs numbered per file."""
    out, counters = [], {}
    for file_name, line in rows:
        counters[file_name] = counters.get(file_name, 0) + 1
        out.append((file_name, counters[file_name], line))
    return out


def write_tables(spark, folder: str | None = None, **tables) -> str:
    """Write ``name=(rows, schema)`` tables as ``<folder>/<name>.parquet``."""
    folder = folder or tempfile.mkdtemp(prefix="run-")
    defaults = {
        "app_observations": OBS_SCHEMA,
        "model_scores": SCORES_SCHEMA,
        "panel_members": PANEL_SCHEMA,
        "published_profile": PROFILE_SCHEMA,
        "validator_lines": LINES_SCHEMA,
    }
    for name, schema in defaults.items():
        rows = tables.get(name, [])
        if name == "validator_lines":
            rows = lines_table(rows)
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def one_hot(bracket: str, weight: float = 1.0) -> list[float]:
    return [weight if b == bracket else 0.0 for b in BRACKETS]
