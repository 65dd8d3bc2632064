"""Map each job that can be expressed in SQL to its equivalent SQL statement."""

from cupel.plans import (
    api_users,
    api_users_sql,
    bronze,
    bronze_sql,
    customers,
    customers_sql,
    dashboard,
    dashboard_sql,
    gold,
    gold_sql,
    history,
    history_sql,
    order_files,
    order_files_sql,
    orders,
    orders_sql,
    privacy,
    privacy_sql,
    quarantine,
    quarantine_sql,
    reconciliation,
    reconciliation_sql,
    refresh,
    refresh_sql,
    sales_analysis,
    sales_analysis_sql,
    workflows,
    workflows_sql,
)
from cupel.streaming import (
    customer_streams,
    customer_streams_sql,
    ingest,
    order_streams,
    order_streams_sql,
)

STATEMENTS = {
    dashboard.serve_sales_dashboard: dashboard_sql.DASHBOARD_TILES,
    refresh.publish_fact_changes: refresh_sql.FACT_CHANGES,
    api_users.land_api_responses: api_users_sql.LANDED_RESPONSES,
    api_users.read_landed_users: api_users_sql.LANDED_USERS,
    api_users.landed_user_changes: api_users_sql.USER_CHANGES,
    api_users.match_landed_users_to_customers: api_users_sql.USERS_MATCHED_TO_CUSTOMERS,
    api_users.api_endpoint_health: api_users_sql.ENDPOINT_HEALTH,
    order_files.unrepaired_order_files: order_files_sql.UNRESOLVED_FAILED_FILES,
    order_files.load_order_files: order_files_sql.LOADED_ORDER_LINES,
    ingest.stream_order_files: order_files_sql.UPLOAD_OUTCOMES,
    bronze.payload_schema_drift: bronze_sql.DOCUMENT_FIELD_TYPES,
    bronze.compact_customer_events: bronze_sql.DISTINCT_WRITES,
    bronze.event_arrival_delays: bronze_sql.ARRIVAL_DELAYS,
    bronze.export_sorted_orders: bronze_sql.SORTED_ORDERS,
    customers.reload_silver_customers: customers_sql.CLEANED_CUSTOMERS,
    customers.audit_customers: customers_sql.NEW_CUSTOMER_REJECTS,
    customers.merge_customers: customers_sql.MERGED_CUSTOMERS,
    customers.repair_silver_customers: customers_sql.LATEST_ROW_PER_CUSTOMER,
    orders.reload_silver_orders: orders_sql.CLEANED_ORDERS,
    orders.audit_orders: orders_sql.NEW_ORDER_REJECTS,
    orders.merge_orders: orders_sql.MERGED_ORDERS,
    orders.reprocess_quarantined_orders: orders_sql.RECOVERED_ORDERS,
    gold.build_dim_customers: gold_sql.CUSTOMER_DIMENSION,
    gold.build_fact_sales: gold_sql.SALES_FACT,
    gold.sales_performance_view: gold_sql.SALES_WITH_CUSTOMERS,
    gold.platform_health_view: gold_sql.REJECT_COUNTS,
    refresh.refresh_warehouse: refresh_sql.REFRESHED_FACT,
    refresh.resume_stopped_refresh: refresh_sql.REFRESHED_REJECT_COUNTS,
    refresh.replay_monthly_refreshes: refresh_sql.BACKFILLED_ORDERS,
    refresh.refresh_changed_fact_days: refresh_sql.CHANGED_FACT_DAYS,
    workflows.first_deployment: workflows_sql.INITIAL_GOLD_PER_CUSTOMER,
    workflows.orchestrated_run: workflows_sql.ROW_COUNTS_BEFORE_AND_AFTER_RUN,
    privacy.read_customers_by_access: privacy_sql.CUSTOMERS_BY_ACCESS,
    privacy.masked_sales_view: privacy_sql.MASKED_SALES,
    privacy.erase_deleted_customers: privacy_sql.ERASED_CUSTOMERS,
    dashboard.sales_kpis: dashboard_sql.HEADLINE_KPIS,
    dashboard.sales_by_day: dashboard_sql.REVENUE_BY_DAY,
    dashboard.sales_by_product: dashboard_sql.REVENUE_BY_PRODUCT,
    dashboard.product_sales_in_period: dashboard_sql.PRODUCT_SALES_IN_PERIOD,
    dashboard.top_customers: dashboard_sql.TOP_CUSTOMERS,
    dashboard.errors_by_reason: dashboard_sql.REJECTS_BY_REASON,
    sales_analysis.sales_summary_cube: sales_analysis_sql.SALES_SUMMARY,
    sales_analysis.product_revenue_trend: sales_analysis_sql.PRODUCT_REVENUE_TREND,
    sales_analysis.top_products_per_month: sales_analysis_sql.MONTHLY_TOP_PRODUCTS,
    sales_analysis.signup_cohort_retention: sales_analysis_sql.COHORT_RETENTION,
    sales_analysis.products_bought_together: sales_analysis_sql.PRODUCT_PAIRS,
    sales_analysis.unusual_order_amounts: sales_analysis_sql.AMOUNT_OUTLIERS,
    history.lookup_customer_history: history_sql.CUSTOMER_LOOKUP,
    history.customers_as_of: history_sql.MONTH_END_CUSTOMERS,
    history.customer_version_history: history_sql.CUSTOMER_VERSIONS,
    history.orders_with_customer_at_order_time: history_sql.ORDERS_WITH_CUSTOMERS_AS_OF,
    history.customer_identity_groups: history_sql.IDENTITY_GROUPS,
    reconciliation.reconcile_customer_events: reconciliation_sql.CUSTOMER_EVENT_OUTCOMES,
    reconciliation.reconcile_order_rows: reconciliation_sql.ORDER_LINE_OUTCOMES,
    reconciliation.orphan_order_causes: reconciliation_sql.MISSING_CUSTOMERS,
    reconciliation.conflicting_order_versions: reconciliation_sql.CONFLICTING_ORDERS,
    reconciliation.revenue_missing_from_gold: reconciliation_sql.REVENUE_BY_CUSTOMER_STATUS,
    reconciliation.silver_integrity_checks: reconciliation_sql.INTEGRITY_FAILURES,
    quarantine.open_rejects_aging: quarantine_sql.OPEN_REJECTS,
    quarantine.reject_spike_days: quarantine_sql.DAILY_REJECT_SPIKES,
    customer_streams.stream_merge_customers: customer_streams_sql.LATEST_VALID_CUSTOMERS,
    customer_streams.stream_audit_customers: customer_streams_sql.CUSTOMER_REJECT_COUNTS,
    customer_streams.stream_edit_bursts: customer_streams_sql.EDIT_BURSTS,
    order_streams.stream_insert_orders: order_streams_sql.FIRST_ARRIVED_ORDERS,
    order_streams.stream_hourly_revenue: order_streams_sql.HOURLY_REVENUE,
    order_streams.stream_orders_await_customers: order_streams_sql.PENDING_ORDERS,
}
