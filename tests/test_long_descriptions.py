"""Test deeply recursive regex matching in a subprocess, since a failure could crash the JVM."""

import subprocess
import sys
from pathlib import Path

SCRIPT = r"""
from turnout.operators.keyword_rules import apply_keyword_rules
from turnout.session import build_session

spark = build_session("local[1]", {"spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1"})
spark.sparkContext.setLogLevel("OFF")
rules = spark.sql(r"SELECT 'deep' AS rule_id, 'description' AS category, r'word(.|\n)*closed' AS rule_key")

def kept(lines):
    text = f"concat('word', repeat('one line.\\n', {lines}), IF(id = 0, 'closed', 'open')) AS class_description"
    return [row.id for row in apply_keyword_rules(spark.range(2).selectExpr("id", text), rules).select("id").collect()]

print(kept(2_000))
try:
    kept(200_000)
except Exception as error:
    print("rule deep needs more stack" in str(error))
print(kept(1))
"""


def test_repeated_regex_group_on_long_text_succeeds_or_reports_rule_id():
    root = Path(__file__).parents[1]
    result = subprocess.run(
        [sys.executable, "-c", SCRIPT],
        cwd=root,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.stdout.split() == ["[1]", "True", "[1]"], result.stderr[-2_000:]
