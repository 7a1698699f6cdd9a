"""Registry of all jobs and queries that run on a directory of input tables, keyed by name."""

import inspect

from leadtally.plans.cards.activation import (
    activation_carrier_extract,
    activation_cycle_cost,
    activation_identifier_checks,
    card_population,
    recon_activation,
)
from leadtally.plans.cards.cohorts import (
    cohort_by_activation_month,
    cohort_exclusions,
    recon_cohort,
)
from leadtally.plans.cards.disputes import trace_disputed_leads
from leadtally.plans.cards.dropoffs import (
    append_dropoff_history,
    dropoff_duplicate_cards,
    dropoff_monthly_summary,
    recon_dropoff,
)
from leadtally.plans.cards.gateway import index_gateway_ids
from leadtally.plans.cards.issued import (
    issued_card_ledger,
    issued_card_summary,
    recon_issued,
)
from leadtally.plans.cards.linking import (
    application_lead_match,
    carrier_id_bridge,
    join_completeness,
)
from leadtally.plans.cards.margin import card_margin_by_carrier
from leadtally.plans.commission.audits import (
    commission_band_repairs,
    commission_band_summary,
    commission_fee_variance,
    commission_unmatched_claims,
)
from leadtally.plans.commission.jobs import commission_statement, recon_commission
from leadtally.plans.commission.register import upsert_contract_register
from leadtally.plans.commission.restatements import (
    delivery_restatements,
    publish_months_replace,
)
from leadtally.plans.esign.comparison import (
    esign_activity_by_month,
    esign_duplicate_asymmetry,
    esign_gaps_by_month,
    esign_register,
    recon_esign,
)
from leadtally.plans.esign.vendor import (
    ingest_vendor_workbooks,
    workbook_column_profile,
)
from leadtally.plans.finance.adjustments import restatement_adjustments
from leadtally.plans.finance.close import month_end_close
from leadtally.plans.finance.controls import (
    contracts_billed_twice,
    statement_line_accounting,
)
from leadtally.plans.finance.invoices import invoice_run
from leadtally.plans.finance.landed import settle_landed_statements
from leadtally.plans.finance.ledger import consolidated_ledger
from leadtally.plans.finance.revenue import (
    cross_lender_conversions,
    lead_conversion_funnel,
    revenue_by_marketing_source,
)
from leadtally.plans.finance.ties import same_day_lead_ties
from leadtally.plans.forecasts.activation import card_activation_model
from leadtally.plans.forecasts.conversion import (
    lead_conversion_model,
    score_conversion_curve,
)
from leadtally.plans.intake.checks import (
    approx_claim_quantiles,
    billing_calendar,
    delivery_register,
    key_health,
)
from leadtally.plans.intake.loads import ingest_lender_workbooks
from leadtally.plans.intake.mix import lead_mix_checks
from leadtally.plans.intake.partitioning import partition_lake
from leadtally.plans.leads.identities import (
    borrower_identity_clusters,
    normalize_phones,
)
from leadtally.plans.leads.index import index_leads
from leadtally.plans.leads.marketing import (
    lead_source_attribution,
    source_rule_coverage,
)
from leadtally.plans.leads.profile import lead_profile
from leadtally.plans.leads.reach import (
    approx_borrower_reach,
    approx_frequent_identities,
)
from leadtally.plans.multichannel.audits import (
    channel_billed_verdicts,
    channel_claim_audit,
    channel_exceptions,
    feedback_verdicts_by_channel,
    repeat_borrower_profile,
)
from leadtally.plans.multichannel.jobs import (
    carrier_loan_report,
    channel_fee_summaries,
    channel_payment_requests,
    channel_statement,
    invoice_lines,
    recon_multichannel,
)
from leadtally.plans.multichannel.settlement import (
    channel_claim_screening,
    channel_lead_ranges,
    feedback_lookback,
)
from leadtally.plans.tiered.audits import (
    tiered_band_violations,
    tiered_identity_mismatches,
    tiered_price_mismatches,
    tiered_repeated_products,
    tiered_repricing_by_true_band,
    tiered_unmatched_rate,
    unmatched_claim_near_misses,
)
from leadtally.plans.tiered.jobs import (
    ingest_tiered_claims,
    recon_tiered,
    tiered_statement,
)
from leadtally.plans.tiered.reports import (
    cross_sell_rate,
    tiered_cards_by_product,
    tiered_fee_by_receiver,
    tiered_fee_summary,
    tiered_sale_mix,
)
from leadtally.plans.tiered.settlement import (
    tiered_candidate_leads,
    tiered_waterfall_match,
)

_ENTRY_POINTS = (
    # Ingestion
    ingest_lender_workbooks,
    lead_mix_checks,
    delivery_register,
    billing_calendar,
    key_health,
    approx_claim_quantiles,
    # Data lake maintenance
    partition_lake,
    index_leads,
    index_gateway_ids,
    # Lead log
    normalize_phones,
    borrower_identity_clusters,
    lead_source_attribution,
    source_rule_coverage,
    lead_profile,
    approx_borrower_reach,
    approx_frequent_identities,
    # Commission lender
    recon_commission,
    commission_statement,
    commission_fee_variance,
    commission_band_summary,
    commission_band_repairs,
    commission_unmatched_claims,
    upsert_contract_register,
    delivery_restatements,
    publish_months_replace,
    # Multichannel lender
    recon_multichannel,
    channel_fee_summaries,
    channel_payment_requests,
    channel_statement,
    invoice_lines,
    carrier_loan_report,
    channel_exceptions,
    channel_claim_audit,
    channel_billed_verdicts,
    feedback_verdicts_by_channel,
    repeat_borrower_profile,
    channel_lead_ranges,
    feedback_lookback,
    channel_claim_screening,
    # Tiered lender
    ingest_tiered_claims,
    recon_tiered,
    tiered_statement,
    tiered_unmatched_rate,
    tiered_band_violations,
    tiered_price_mismatches,
    tiered_identity_mismatches,
    tiered_repeated_products,
    tiered_repricing_by_true_band,
    unmatched_claim_near_misses,
    tiered_fee_summary,
    tiered_fee_by_receiver,
    tiered_cards_by_product,
    tiered_sale_mix,
    cross_sell_rate,
    tiered_candidate_leads,
    tiered_waterfall_match,
    # Cards
    recon_activation,
    activation_cycle_cost,
    activation_identifier_checks,
    activation_carrier_extract,
    card_population,
    recon_cohort,
    cohort_exclusions,
    cohort_by_activation_month,
    trace_disputed_leads,
    recon_dropoff,
    append_dropoff_history,
    dropoff_duplicate_cards,
    dropoff_monthly_summary,
    recon_issued,
    issued_card_ledger,
    issued_card_summary,
    carrier_id_bridge,
    application_lead_match,
    join_completeness,
    card_margin_by_carrier,
    # E-signatures
    esign_register,
    recon_esign,
    esign_gaps_by_month,
    esign_duplicate_asymmetry,
    esign_activity_by_month,
    ingest_vendor_workbooks,
    workbook_column_profile,
    # Cross-partner finance
    settle_landed_statements,
    month_end_close,
    contracts_billed_twice,
    statement_line_accounting,
    invoice_run,
    consolidated_ledger,
    restatement_adjustments,
    same_day_lead_ties,
    revenue_by_marketing_source,
    lead_conversion_funnel,
    cross_lender_conversions,
    # Forecasts
    card_activation_model,
    lead_conversion_model,
    score_conversion_curve,
)
JOBS = {entry_point.__name__: entry_point for entry_point in _ENTRY_POINTS}


def get_job_description(job_name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[job_name]).splitlines()[0]
