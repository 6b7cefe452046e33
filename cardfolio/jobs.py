"""Job registry. Each job takes ``(spark, source)`` and optional settings, and returns a DataFrame."""

from cardfolio.plans.accounts.activity import (
    dormant_accounts,
    peak_spend_against_limit,
    spending_bursts,
)
from cardfolio.plans.accounts.monthly import (
    account_cohort_activity,
    account_spend_trend,
    monthly_account_statements,
)
from cardfolio.plans.accounts.profiles import indexed_account_profiles
from cardfolio.plans.customers.demographics import (
    demographic_spend_cube,
    regional_segments,
)
from cardfolio.plans.customers.households import linked_customer_groups
from cardfolio.plans.customers.rfm import (
    rfm_metrics,
    rfm_scores,
    segment_migration,
    value_segments,
)
from cardfolio.plans.customers.snapshots import monthly_rfm_snapshots
from cardfolio.plans.estimates.distributions import (
    approx_busiest_keys,
    approx_rfm_cutoffs,
    sampled_baseline_estimate,
)
from cardfolio.plans.estimates.reach import (
    approx_active_customers,
    approx_rolling_reach,
)
from cardfolio.plans.generation.build import build_warehouse
from cardfolio.plans.generation.dimensions import seed_dimensions
from cardfolio.plans.generation.transactions import (
    populate_transactions_fixed_volume,
    populate_transactions_per_account,
)
from cardfolio.plans.loading.batches import (
    append_new_transactions,
    insert_products_if_absent,
    refresh_warehouse,
)
from cardfolio.plans.loading.chunk_folder import load_chunk_folder
from cardfolio.plans.loading.chunks import load_csv_chunks, read_chunk_records
from cardfolio.plans.loading.refresh_report import refresh_and_report
from cardfolio.plans.loading.signups import onboard_signups
from cardfolio.plans.loading.updates import (
    merge_transaction_updates,
    refresh_monthly_summary,
)
from cardfolio.plans.models.anomalies import unusual_transactions
from cardfolio.plans.models.chargebacks import chargeback_risk
from cardfolio.plans.models.clusters import rfm_clusters
from cardfolio.plans.models.customer_outlook import (
    customer_baseline_forecast,
    lapse_risk,
)
from cardfolio.plans.models.daily_forecast import daily_baseline_forecast
from cardfolio.plans.models.persistence import spend_tier_persistence
from cardfolio.plans.models.recommendations import merchant_recommendations
from cardfolio.plans.models.targeting import offer_targeting_model
from cardfolio.plans.models.uplift import incremental_spend_estimate
from cardfolio.plans.offer.alternatives import (
    cashback_cap_scenarios,
    growth_only_offer_cost,
)
from cardfolio.plans.offer.baseline import (
    baseline_spend,
    heavy_spenders,
    spend_concentration,
    spend_distribution,
    top_spenders_per_state,
)
from cardfolio.plans.offer.cannibalization import (
    cannibalization_sensitivity,
    cashback_cannibalization,
    monthly_cannibalization,
    portfolio_report,
)
from cardfolio.plans.offer.holdout import measured_offer_uplift, offer_holdout_sample
from cardfolio.plans.offer.profitability import (
    cashback_top_up_cost,
    customer_profitability,
)
from cardfolio.plans.offer.trial import settle_offer_cashback
from cardfolio.plans.quality.chunks import (
    audit_column_types,
    reconcile_chunks_with_fact,
)
from cardfolio.plans.quality.keys import (
    audit_foreign_keys,
    audit_primary_keys,
    audit_unique_account_numbers,
)
from cardfolio.plans.quality.profiling import (
    profile_transaction_columns,
    table_row_counts,
)
from cardfolio.plans.quality.transactions import (
    audit_duplicate_batches,
    audit_transaction_consistency,
    find_double_charges,
)
from cardfolio.plans.spending.baskets import frequent_merchant_sets, merchant_affinity
from cardfolio.plans.spending.categories import (
    category_spend_year_over_year,
    spend_by_zip_region,
    ticket_percentiles,
)
from cardfolio.plans.spending.extracts import (
    categorize_trailing_spend,
    enrich_transactions,
)
from cardfolio.plans.spending.merchants import (
    merchant_catalog,
    status_rates_by_merchant,
)
from cardfolio.plans.storage.export import (
    export_transactions_csv,
    resplit_chunk_files,
    split_csv_in_file_order,
    split_export_into_chunks,
)
from cardfolio.plans.storage.layout import layout_dimensions, layout_transactions
from cardfolio.plans.storage.transfer import transfer_fact_table
from cardfolio.streaming.customers import stream_customer_rfm
from cardfolio.streaming.landing import (
    stream_ingest_transactions,
    stream_load_chunk_files,
)
from cardfolio.streaming.offer_cost import stream_daily_offer_cost
from cardfolio.streaming.status import (
    stream_chargeback_matching,
    stream_current_status,
    stream_hourly_status_counts,
)
from cardfolio.streaming.velocity import stream_card_velocity

_ALL_JOBS = (
    # Cashback offer
    cashback_cannibalization,
    portfolio_report,
    monthly_cannibalization,
    cannibalization_sensitivity,
    baseline_spend,
    spend_distribution,
    heavy_spenders,
    spend_concentration,
    top_spenders_per_state,
    offer_holdout_sample,
    measured_offer_uplift,
    cashback_top_up_cost,
    customer_profitability,
    cashback_cap_scenarios,
    growth_only_offer_cost,
    settle_offer_cashback,
    # Customers
    rfm_metrics,
    rfm_scores,
    value_segments,
    segment_migration,
    regional_segments,
    demographic_spend_cube,
    linked_customer_groups,
    monthly_rfm_snapshots,
    # Accounts
    spending_bursts,
    peak_spend_against_limit,
    dormant_accounts,
    account_spend_trend,
    monthly_account_statements,
    account_cohort_activity,
    indexed_account_profiles,
    # Spending
    enrich_transactions,
    categorize_trailing_spend,
    merchant_affinity,
    frequent_merchant_sets,
    spend_by_zip_region,
    category_spend_year_over_year,
    ticket_percentiles,
    merchant_catalog,
    status_rates_by_merchant,
    # Synthetic portfolio
    build_warehouse,
    seed_dimensions,
    populate_transactions_per_account,
    populate_transactions_fixed_volume,
    # Export, transfer and layout
    export_transactions_csv,
    split_export_into_chunks,
    resplit_chunk_files,
    split_csv_in_file_order,
    layout_transactions,
    layout_dimensions,
    transfer_fact_table,
    # Loads
    insert_products_if_absent,
    append_new_transactions,
    refresh_warehouse,
    refresh_and_report,
    read_chunk_records,
    load_csv_chunks,
    load_chunk_folder,
    onboard_signups,
    merge_transaction_updates,
    refresh_monthly_summary,
    # Audits
    audit_primary_keys,
    audit_foreign_keys,
    audit_unique_account_numbers,
    audit_column_types,
    reconcile_chunks_with_fact,
    table_row_counts,
    profile_transaction_columns,
    audit_transaction_consistency,
    audit_duplicate_batches,
    find_double_charges,
    # Estimates
    approx_rfm_cutoffs,
    approx_busiest_keys,
    sampled_baseline_estimate,
    approx_active_customers,
    approx_rolling_reach,
    # Models
    chargeback_risk,
    rfm_clusters,
    lapse_risk,
    customer_baseline_forecast,
    daily_baseline_forecast,
    spend_tier_persistence,
    merchant_recommendations,
    incremental_spend_estimate,
    offer_targeting_model,
    unusual_transactions,
    # Streams
    stream_ingest_transactions,
    stream_load_chunk_files,
    stream_current_status,
    stream_hourly_status_counts,
    stream_chargeback_matching,
    stream_daily_offer_cost,
    stream_customer_rfm,
    stream_card_velocity,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
