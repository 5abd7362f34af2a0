"""Command-line entry point: run a job on an input and an output path.

    python -m basketeer [-D key=value]... [--job NAME] [--mode MODE] <in> <out>

Generic options come first and are stripped before the paths are counted:
``-D key=value`` sets a Spark configuration value, ``--job`` picks the job
(``wordcount`` by default; also ``itemsets`` and ``rules`` over text baskets,
with ``-D basketeer.min_support=...`` and ``-D basketeer.min_confidence=...``),
and ``--mode`` is ``errorifexists`` (default) or ``overwrite``. Exactly two
paths must remain, otherwise a usage message is printed and the exit status
is 2. A job that fails exits with 1, a job that succeeds with 0.
"""

from __future__ import annotations

import sys

from basketeer.plans import text_jobs

USAGE = "Usage: basketeer [-D key=value]... [--job wordcount|itemsets|rules] " \
        "[--mode errorifexists|overwrite] <in> <out>"
JOBS = ("wordcount", "itemsets", "rules")
MODES = ("errorifexists", "overwrite")


class UsageError(Exception):
    pass


def parse_args(argv):
    """Split generic options from the remaining arguments."""
    conf, job, mode, rest = {}, "wordcount", "errorifexists", []
    it = iter(argv)
    for arg in it:
        if arg == "-D" or arg.startswith("-D"):
            pair = next(it, None) if arg == "-D" else arg[2:]
            if not pair or "=" not in pair:
                raise UsageError("-D needs key=value")
            key, value = pair.split("=", 1)
            conf[key] = value
        elif arg in ("--job", "--mode"):
            value = next(it, None)
            if value is None:
                raise UsageError(f"{arg} needs a value")
            if arg == "--job":
                job = value
            else:
                mode = value
        elif arg.startswith("--"):
            raise UsageError(f"unknown option {arg}")
        else:
            rest.append(arg)
    if job not in JOBS:
        raise UsageError(f"unknown job {job!r}")
    if mode not in MODES:
        raise UsageError(f"unknown mode {mode!r}")
    if len(rest) != 2:
        raise UsageError("exactly an input and an output path are required")
    return conf, job, mode, rest[0], rest[1]


def run(spark, job: str, mode: str, conf: dict, input_path: str, output_path: str) -> None:
    support = conf.get("basketeer.min_support", text_jobs.TEXT_SUPPORT)
    if job == "wordcount":
        text_jobs.word_count_job(spark, input_path, output_path, mode)
    elif job == "itemsets":
        text_jobs.text_basket_itemsets_job(spark, input_path, output_path, mode,
                                           min_support=support)
    else:
        confidence = float(conf.get("basketeer.min_confidence", text_jobs.TEXT_CONFIDENCE))
        text_jobs.text_basket_rules_job(spark, input_path, output_path, mode,
                                        min_support=support, min_confidence=confidence)


def main(argv=None, spark=None) -> int:
    argv = sys.argv[1:] if argv is None else list(argv)
    try:
        conf, job, mode, input_path, output_path = parse_args(argv)
    except UsageError as err:
        print(f"{err}\n{USAGE}", file=sys.stderr)
        return 2
    try:
        if spark is None:
            from basketeer.session import build_session
            spark_conf = {k: v for k, v in conf.items() if not k.startswith("basketeer.")}
            spark = build_session("basketeer-" + job, conf=spark_conf)
        run(spark, job, mode, conf, input_path, output_path)
    except Exception as err:
        print(f"job {job} failed: {err}", file=sys.stderr)
        return 1
    return 0
