"""Registry of the jobs exposed by the CLI, grouped by category."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from galleria.plans.dumps import backup, inspection, lookups, onboarding, restore, seeds
from galleria.plans.dumps import customers as dumped_customers
from galleria.plans.generation import catalog, orders, shops
from galleria.plans.migration import migrate, planning, untangling
from galleria.plans.models import categories, demand, recommendations
from galleria.plans.models import customers as customer_models
from galleria.plans.quality import (
    audits,
    constraints,
    duplicates,
    enforcement,
    profiling,
    repairs,
)
from galleria.plans.reports import buyers, demo, estimates, facts, sales, tenants
from galleria.plans.tenancy import (
    admission,
    export,
    isolation,
    lifecycle,
    scoping,
    views,
)
from galleria.plans.writes import catalog as catalog_writes
from galleria.plans.writes import checkout, replay, statements
from galleria.plans.writes import customers as customer_writes
from galleria.streaming import dumps as dump_streams
from galleria.streaming import orders as order_streams
from galleria.streaming import writes as write_streams

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, tuple[Job, ...]] = {
    "Dump and restore": (
        restore.restore_dump,
        restore.restore_multi_tenant,
        backup.dump_dataset,
        backup.verify_dump,
        seeds.load_insert_scripts,
        seeds.append_labels_with_ids,
        lookups.load_word_lists,
        lookups.add_lookups,
        onboarding.onboard_dump_as_tenant,
        dumped_customers.merge_dump_customers,
        inspection.read_dump_blocks,
        inspection.decode_dump_table,
        inspection.decode_dump_orders,
        inspection.decode_dump_articles,
        inspection.quarantine_dump_lines,
        inspection.check_dump_sequences,
        inspection.check_primary_keys,
    ),
    "Tenant isolation": (
        scoping.scope_customers,
        scoping.scope_articles,
        scoping.scope_stock,
        scoping.scope_addresses,
        scoping.scope_order_positions,
        views.tenant_sql,
        views.tenant_sql_views,
        isolation.isolation_test_suite,
        isolation.visible_counts,
        isolation.scoped_consistency,
        isolation.isolation_probe,
        isolation.unowned_rows,
        isolation.cross_tenant_references,
        export.export_tenant_folders,
        admission.add_tenants,
        lifecycle.tenant_extract_closure,
        lifecycle.offboard_tenant,
    ),
    "Writes under the tenant policy": (
        statements.tenant_insert,
        statements.tenant_update,
        statements.tenant_delete,
        statements.try_updates,
        customer_writes.tenant_insert_customers,
        customer_writes.tenant_update_customers,
        customer_writes.tenant_delete_customers,
        customer_writes.customer_email_history,
        catalog_writes.tenant_bulk_discount,
        catalog_writes.tenant_purge_articles,
        catalog_writes.merge_stock_writes,
        checkout.place_basket_orders,
        replay.apply_write_log,
    ),
    "Migration to tenants": (
        migrate.migrate_to_tenants,
        migrate.order_tenant_conflicts,
        migrate.deal_customers_round_robin,
        migrate.spread_labels_randomly,
        planning.assign_customers_by_purchases,
        planning.conflict_free_groups,
        planning.balanced_tenant_split,
        untangling.copy_shared_goods,
    ),
    "Checks and repairs": (
        constraints.check_table_ids,
        constraints.check_unique_values,
        constraints.check_not_null,
        constraints.check_foreign_keys,
        constraints.check_domains,
        constraints.check_restrict_delete,
        audits.consistency_audit,
        audits.sampled_consistency_audit,
        audits.reconcile_order_totals,
        audits.audit_discounts,
        audits.audit_address_links,
        audits.expand_product_variants,
        duplicates.double_submitted_orders,
        duplicates.customer_identity_groups,
        enforcement.enforce_constraints,
        repairs.clear_dangling_references,
        repairs.merge_duplicate_customers,
    ),
    "Profiling": (
        profiling.schema_report,
        profiling.profile_columns,
        profiling.implied_relationships,
        profiling.approx_column_cardinalities,
        profiling.approx_hot_keys,
    ),
    "Reports": (
        demo.tenant_demo_session,
        tenants.revenue_by_tenant,
        tenants.tenant_distribution,
        tenants.customer_directory,
        tenants.recent_orders,
        tenants.product_catalog,
        tenants.entity_sample,
        facts.order_line_facts,
        buyers.monthly_tenant_revenue,
        buyers.customer_cohorts,
        sales.category_sales_rollup,
        sales.top_products_per_tenant,
        sales.cross_tenant_sales,
        sales.stock_cover,
        sales.products_bought_together,
        estimates.approx_distinct_buyers,
        estimates.approx_order_value_quantiles,
        estimates.approx_tenant_overlap,
    ),
    "Sample data": (
        shops.build_sample_shop,
        catalog.build_catalog,
        catalog.derive_stock,
        orders.build_orders,
        orders.reprice_orders,
        shops.sample_customers_per_tenant,
    ),
    "Streams": (
        dump_streams.stream_dump_ingest,
        order_streams.stream_daily_revenue,
        order_streams.stream_order_completion,
        order_streams.stream_consistency_alerts,
        write_streams.stream_route_tenant_writes,
        write_streams.stream_stock_levels,
    ),
    "Models": (
        recommendations.recommend_products,
        categories.predict_product_category,
        customer_models.predict_repeat_purchase,
        customer_models.segment_customers,
        demand.forecast_tenant_orders,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
