"""Registry of all jobs, grouped by category and indexed by name."""

from cupel.models import demand, recommendations, repeat_buyers, segments
from cupel.plans import (
    api_users,
    bronze,
    change_feed,
    customers,
    dashboard,
    estimates,
    gold,
    history,
    order_files,
    orders,
    privacy,
    quarantine,
    reconciliation,
    refresh,
    sales_analysis,
    workflows,
)
from cupel.streaming import customer_streams, ingest, order_streams

JOB_GROUPS = {
    "Whole runs": (
        workflows.first_deployment,
        workflows.orchestrated_run,
        workflows.feeds_to_daily_revenue,
        refresh.refresh_warehouse,
        refresh.resume_stopped_refresh,
        refresh.replay_monthly_refreshes,
        refresh.refresh_changed_fact_days,
        refresh.publish_fact_changes,
    ),
    "User directory": (
        api_users.fetch_api_endpoints,
        api_users.land_api_responses,
        api_users.read_landed_users,
        api_users.landed_user_changes,
        api_users.match_landed_users_to_customers,
        api_users.api_endpoint_health,
    ),
    "Change feed": (
        ingest.ingest_customer_changes,
        ingest.fan_out_change_feed,
        change_feed.change_feed_outcomes,
        change_feed.changed_document_fields,
        change_feed.change_feed_gaps,
    ),
    "Order files": (
        order_files.load_order_files,
        ingest.stream_order_files,
        order_files.load_csv,
        ingest.stream_files,
        order_files.sync_order_folder,
        order_files.unrepaired_order_files,
    ),
    "Bronze": (
        bronze.compact_customer_events,
        bronze.export_sorted_orders,
        bronze.payload_schema_drift,
        bronze.event_arrival_delays,
    ),
    "Silver": (
        customers.reload_silver_customers,
        customers.audit_customers,
        customers.merge_customers,
        customers.repair_silver_customers,
        orders.reload_silver_orders,
        orders.audit_orders,
        orders.merge_orders,
        orders.reprocess_quarantined_orders,
    ),
    "Gold": (
        gold.build_dim_customers,
        gold.build_fact_sales,
        gold.sales_performance_view,
        gold.platform_health_view,
    ),
    "Dashboards": (
        dashboard.serve_sales_dashboard,
        dashboard.sales_kpis,
        dashboard.sales_by_day,
        dashboard.sales_by_product,
        dashboard.product_sales_in_period,
        dashboard.top_customers,
        dashboard.preview_sales,
        dashboard.errors_by_reason,
    ),
    "Sales analysis": (
        sales_analysis.sales_summary_cube,
        sales_analysis.product_revenue_trend,
        sales_analysis.top_products_per_month,
        sales_analysis.signup_cohort_retention,
        sales_analysis.products_bought_together,
        sales_analysis.unusual_order_amounts,
        estimates.approx_distinct_orders_and_buyers,
        estimates.approx_ticket_percentiles,
        estimates.approx_heavy_customers,
    ),
    "Customer history": (
        history.lookup_customer_history,
        history.customers_as_of,
        history.customer_version_history,
        history.orders_with_customer_at_order_time,
        history.customer_identity_groups,
    ),
    "Data quality": (
        reconciliation.reconcile_customer_events,
        reconciliation.reconcile_order_rows,
        reconciliation.orphan_order_causes,
        reconciliation.conflicting_order_versions,
        reconciliation.revenue_missing_from_gold,
        reconciliation.silver_integrity_checks,
        reconciliation.data_dictionary,
        quarantine.open_rejects_aging,
        quarantine.reject_spike_days,
        quarantine.sample_rejects_for_review,
    ),
    "Personal data": (
        privacy.read_customers_by_access,
        privacy.masked_sales_view,
        privacy.redact_quarantine_emails,
        privacy.erase_deleted_customers,
    ),
    "Streams": (
        customer_streams.stream_merge_customers,
        customer_streams.stream_audit_customers,
        customer_streams.stream_edit_bursts,
        order_streams.stream_insert_orders,
        order_streams.stream_hourly_revenue,
        order_streams.stream_orders_await_customers,
    ),
    "Models": (
        demand.forecast_product_demand,
        segments.segment_customers,
        repeat_buyers.predict_repeat_buyers,
        recommendations.recommend_products,
    ),
}

JOBS = {job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs}
