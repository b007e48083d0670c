import inspect
from pathlib import Path

from reelscore import cli
from reelscore.plans import study
from reelscore.plans.assessment_sql import VALIDATION_RMSE


def test_every_job_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    usage = cli.build_parser().format_help()
    for name, job in cli.discover_jobs().items():
        assert inspect.getdoc(job) and name in usage and f"`{name}`" in readme
