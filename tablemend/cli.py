"""Command line: run a migration phase or a check over a snapshot folder.

    python -m tablemend.cli migrate INPUT OUTPUT      # pre phase, upgrades, post phase; publish OUTPUT
    python -m tablemend.cli pre INPUT OUTPUT          # pre phase only
    python -m tablemend.cli upgrade INPUT OUTPUT --upgrade MODULE:FUNCTION   # upgrades only
    python -m tablemend.cli post INPUT OUTPUT         # post phase only
    python -m tablemend.cli phases INPUT OUTPUT       # all three, each as a snapshot below OUTPUT
    python -m tablemend.cli resume INPUT RUN_DIR      # step by step, resumable in RUN_DIR
    python -m tablemend.cli check NAME INPUT [--out FOLDER]   # one report, shown or saved

``--upgrade MODULE:FUNCTION`` names a function that takes a dict of DataFrames by table name and returns
the upgraded one. Given several times, upgrades run in that order. ``--made-from SAVED=TABLE`` declares
that a saved table was made from another, and is dropped with it.

Change lists are printed (or saved with ``--out``) as
``table_name, row_key, column_name, change, old_value, new_value, rows``.
"""

from __future__ import annotations

import argparse

from tablemend.session import build_session

CHECKS = {
    "views_to_blank": "tablemend.plans.views:views_to_blank",
    "broken_view_descendants": "tablemend.plans.views:broken_view_descendants",
    "malformed_view_arch": "tablemend.plans.views:malformed_view_arch",
    "missing_owner_modules": "tablemend.plans.registry:missing_owner_modules",
    "conflicting_xmlids": "tablemend.plans.registry:conflicting_xmlids",
    "unknown_statement_defaults": "tablemend.plans.defaults:unknown_statement_defaults",
    "statement_defaults_plan": "tablemend.plans.defaults:statement_defaults_plan",
    "invalid_default_json": "tablemend.plans.defaults:invalid_default_json",
    "migration_step_counts": "tablemend.plans.runs:migration_step_counts",
    "snapshot_row_counts": "tablemend.plans.profiles:snapshot_row_counts",
    "load_snapshot": "tablemend.plans.profiles:load_snapshot",
}


def _load(ref: str):
    """The function that ``MODULE:FUNCTION`` names."""
    import importlib
    module, name = ref.split(":")
    return getattr(importlib.import_module(module), name)


def _emit(df, out: str | None) -> None:
    if out:
        df.write.mode("errorifexists").parquet(out)
    else:
        print("\t".join(df.columns))
        for row in df.toLocalIterator():
            print("\t".join("NULL" if value is None else str(value) for value in row))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablemend")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("migrate", "pre", "upgrade", "post", "phases", "resume"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("run_dir" if name == "resume" else "output")
        p.add_argument("--changes", help="folder to save the change list in")
        if name not in ("pre", "post"):
            p.add_argument("--upgrade", action="append", default=[], type=_load, dest="upgrades",
                           metavar="MODULE:FUNCTION", required=name == "upgrade")
        if name in ("migrate", "pre", "phases"):
            p.add_argument("--made-from", action="append", default=[], metavar="SAVED=TABLE")
        if name == "resume":
            p.add_argument("--output", help="folder to publish the finished snapshot in")
    p = sub.add_parser("check")
    p.add_argument("name", choices=sorted(CHECKS))
    p.add_argument("input")
    p.add_argument("--out")
    args = parser.parse_args(argv)

    spark = build_session()
    from tablemend.plans import runs
    reads: dict[str, list[str]] = {}
    for pair in getattr(args, "made_from", []):
        saved, _, table = pair.partition("=")
        reads.setdefault(saved, []).append(table)
    if args.command == "migrate":
        _emit(runs.migrate_database(spark, args.input, args.upgrades, args.output, reads), args.changes)
    elif args.command == "pre":
        _emit(runs.pre_migration_changes(spark, args.input, args.output, reads), args.changes)
    elif args.command == "upgrade":
        _emit(runs.upgrade_changes(spark, args.input, args.upgrades, args.output), args.changes)
    elif args.command == "post":
        _emit(runs.post_migration_changes(spark, args.input, args.output), args.changes)
    elif args.command == "phases":
        _emit(runs.migrate_in_phases(spark, args.input, args.upgrades, args.output, reads), args.changes)
    elif args.command == "resume":
        _emit(runs.resume_migration(spark, args.input, args.run_dir, None, args.upgrades, args.output),
              args.changes)
    else:
        _emit(_load(CHECKS[args.name])(spark, args.input), args.out)


if __name__ == "__main__":
    main()
