"""Parse command-line arguments and run the requested job."""

import argparse
import csv
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from coverbook.cli import commands
from coverbook.cli.arguments import Parser, add_command, add_report, add_stream
from coverbook.models import churn, lapse, lifetime_value, payments
from coverbook.quality import arrivals, effects, losses, premiums, profiles, versions
from coverbook.reports import (
    billing,
    customers,
    estimates,
    identities,
    lifecycle,
    portfolio,
    renewals,
)
from coverbook.schemas import SchemaMismatchError
from coverbook.session import create_session
from coverbook.stages import validate
from coverbook.streaming.billing import DailyCollections, OpenInstallments
from coverbook.streaming.policies import (
    CurrentPolicies,
    PolicyValidation,
    StatusSummary,
)
from coverbook.warehouse import history, merges
from coverbook.warehouse.checks import TotalsDiffer
from coverbook.warehouse.daily import StageFailed
from coverbook.warehouse.journal import RunInProgress

log = logging.getLogger("coverbook")

COMMANDS = (
    commands.import_tables,
    commands.import_residues,
    commands.import_query,
    commands.import_changes,
    commands.readiness,
    commands.cleanse,
    commands.validate,
    commands.deduplicate,
    commands.enrich,
    commands.refine,
    commands.replay,
    commands.erase,
    commands.daily_run,
    commands.import_and_run,
    commands.full_load,
    commands.catch_up,
    commands.restate,
    commands.register,
    commands.restore_views,
    commands.check,
    commands.audit_days,
    commands.compare,
    commands.archive,
    commands.unarchive,
    commands.superseded,
)

# Jobs that read the raw tables and produce a single result, grouped by parent command.
REPORTS = {
    ("history", "Keep tables of how policies and customers changed."): (
        history.policy_history,
        history.fact_snapshot_diff,
        merges.merge_policy_changes,
        merges.merge_customer_history,
    ),
    (
        "quality",
        "Measure what the raw tables hold and what refinement changes or loses.",
    ): (
        profiles.profile_raw_tables,
        profiles.approx_heavy_keys,
        effects.cleansing_impact,
        effects.validation_rule_report,
        effects.quarantine_repair_times,
        validate.quarantine_policies_strict,
        losses.reconcile_raw_to_fact,
        premiums.reconcile_premium_to_schedule,
        losses.orphan_policies,
        losses.referential_integrity,
        versions.conflicting_versions,
        versions.stale_policies,
        arrivals.late_arrivals,
        arrivals.drop_volume_check,
    ),
    ("report", "Write a report or mart for analysts."): (
        portfolio.quarterly_enrollment_report,
        portfolio.portfolio_cube,
        portfolio.earned_premium,
        portfolio.unearned_premium_reserve,
        portfolio.month_end_book,
        customers.customer_demographics,
        customers.customer_overview,
        customers.top_customers,
        customers.cover_spells,
        identities.resolve_customer_identities,
        identities.similar_customers,
        lifecycle.status_transitions,
        lifecycle.in_force_movements,
        lifecycle.lapse_survival,
        lifecycle.endorsement_activity,
        billing.installment_settlement,
        billing.arrears_aging,
        billing.policy_ledger,
        billing.allocate_payments,
        billing.payments_with_policy_state,
        billing.monthly_collections,
        renewals.renewal_retention,
        renewals.renewals_due,
        renewals.renewal_chains,
        estimates.approx_distinct_customers,
        estimates.approx_premium_quantiles,
    ),
    ("forecast", "Score policies or customers for retention work."): (
        lapse.predict_policy_lapse,
        churn.predict_customer_churn,
        payments.predict_customer_payments,
        lifetime_value.customer_lifetime_value,
    ),
}

STREAMS = (
    PolicyValidation,
    CurrentPolicies,
    StatusSummary,
    DailyCollections,
    OpenInstallments,
)

# Errors with self-explanatory messages; all others propagate with a traceback.
EXPECTED_ERRORS = (
    FileNotFoundError,
    RunInProgress,
    SchemaMismatchError,
    StageFailed,
    TotalsDiffer,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. The parsed namespace exposes the command handler as ``run``."""
    parser = Parser(
        prog="coverbook", description="A life insurer's policy warehouse on Spark."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_group(name: str, description: str) -> argparse.Action:
        group_parser = subparsers.add_parser(
            name, help=description, description=description
        )
        return group_parser.add_subparsers(metavar="name", required=True)

    for command in COMMANDS:
        add_command(subparsers, command)
    for (name, description), reports in REPORTS.items():
        report_subparsers = add_group(name, description)
        for report in reports:
            add_report(report_subparsers, report)
    stream_subparsers = add_group(
        "stream", "Keep a table up to date as raw files arrive."
    )
    for job_cls in STREAMS:
        add_stream(stream_subparsers, job_cls)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status. Spark starts only if the arguments are valid."""
    arguments = vars(build_parser().parse_args(argv))
    run = arguments.pop("run")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = run(create_session(), **arguments)
    except EXPECTED_ERRORS as exc:
        log.error("%s", exc)
        return 1
    if result_df is not None:
        _print_all_rows(result_df)
    return 0


def _print_all_rows(df: DataFrame) -> None:
    """Print a header and all rows as pipe-delimited text, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="|", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())
