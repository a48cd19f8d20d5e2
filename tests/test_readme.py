"""Check that the README lists every job and that its examples run as written."""

import re
import shutil
from pathlib import Path

from marketframe.cli import get_jobs

README = Path(__file__).resolve().parents[1] / "README.md"


def test_readme_lists_every_job():
    assert [
        name for name in get_jobs() if f"| `{name}` |" not in README.read_text()
    ] == []


def test_readme_examples_run(spark, market, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shutil.copy(f"{market}/intraday_bars.parquet", landing_dir)
    namespace = {
        "spark": spark,
        "data_dir": market,
        "landing_dir": str(landing_dir),
        "store_dir": str(tmp_path / "store"),
    }
    for example in re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL):
        exec(example, namespace)
    assert all(namespace[name].count() for name in ("daily", "live", "rolled_up"))
    for row in namespace["forecasts"].collect():
        assert abs(row.forecast_open / row.last_close - 1) < 0.25
