"""Test that the README's examples run as written and the queries it references exist."""

import pkgutil
import re
import shutil
from pathlib import Path

README = (Path(__file__).parent.parent / "README.md").read_text()


def test_python_examples_run(spark, odd_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd_dir}/captions.parquet", tmp_path / "inbox")
    code = "\n".join(re.findall(r"```python\n(.*?)```", README, re.DOTALL))
    code = re.sub(r'"(?=inbox|out/)', f'"{tmp_path}/', code).replace(
        '"data/', f'"{odd_dir}/'
    )
    exec(code, {"spark": spark, "__name__": "example"})
    assert spark.read.parquet(str(tmp_path / "out" / "translated")).count() > 0


def test_referenced_queries_exist():
    names = re.findall(
        r"`((?:shards|languages|corpus|scores|profile|similarity)\.\w+)`", README
    )
    assert len(names) > 15
    assert all(
        callable(pkgutil.resolve_name(f"polycaption.plans.{name}")) for name in names
    )
