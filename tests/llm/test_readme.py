import re
from pathlib import Path

from pickwise import llm


def test_readme_example_runs(spark, tiny_dir, capsys):
    (example,) = re.findall(
        r"```python\n(.*?)```",
        Path(llm.__file__).with_name("README.md").read_text(),
        re.DOTALL,
    )
    exec(example, {"spark": spark, "lake": tiny_dir})
    assert "doc_ids" in capsys.readouterr().out
