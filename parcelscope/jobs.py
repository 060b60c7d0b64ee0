"""Every job of the library by name: ``JOBS[name](spark, base_dir) -> DataFrame``."""

from parcelscope.plans import (
    audit, datasets, late_delivery, order_checks, order_features, patterns, quality, risk, streams,
    trends)
from parcelscope.plans import model as modelling

JOBS = {
        "delivered_cohort": late_delivery.delivered_cohort,
        "late_label_cohort": late_delivery.late_label_cohort,
        "late_label_all": late_delivery.late_label_all,
        "order_time_features": late_delivery.order_time_features,
        "promised_days_bucket": late_delivery.promised_days_bucket,
        "item_totals": datasets.item_totals,
        "item_rollup_sellers": datasets.item_rollup_with_sellers,
        "orders_with_items_checked_join": datasets.orders_with_items_checked_join,
        "orders_with_customer_checked_join": datasets.orders_with_customer_checked_join,
        "late_delivery_analysis_base": datasets.late_delivery_analysis_base,
        "analysis_grain_check": datasets.analysis_grain_check,
        "order_dataset_build": datasets.order_dataset_build,
        "typed_orders_layer": datasets.typed_orders_layer,
        "late_delivery_report": datasets.late_delivery_report,
        "table_row_counts": audit.table_row_counts,
        "label_counts": late_delivery.label_counts,
        "class_balance": late_delivery.class_balance,
        "describe_promised_days": late_delivery.describe_promised_days,
        "non_positive_windows": late_delivery.non_positive_windows,
        "late_rate_by_window": late_delivery.late_rate_by_window,
        "medians_by_label": late_delivery.medians_by_label,
        "late_rate_by_sellers": late_delivery.late_rate_by_sellers,
        "late_rate_by_state": late_delivery.late_rate_by_state,
        "top_late_states": late_delivery.top_late_states,
        "late_rate_by_month": late_delivery.late_rate_by_month,
        "late_rate_by_state_and_month": late_delivery.late_rate_by_state_and_month,
        "late_rate_by_category": late_delivery.late_rate_by_category,
        "late_rate_by_seller": late_delivery.late_rate_by_seller,
        "late_rate_by_route": late_delivery.late_rate_by_route,
        "review_score_by_lateness": late_delivery.review_score_by_lateness,
        "late_rate_by_payment_type": late_delivery.late_rate_by_payment_type,
        "monthly_order_volume": late_delivery.monthly_order_volume,
        "delivery_delay_by_state": late_delivery.delivery_delay_by_state,
        "seller_handover_compliance": late_delivery.seller_handover_compliance,
        "late_rate_by_handover_delay": late_delivery.late_rate_by_handover_delay,
        "retention_after_first_delivery": late_delivery.retention_after_first_delivery,
        "customer_state_mismatch": audit.customer_state_mismatch,
        "approx_promised_days_quantiles": late_delivery.approx_promised_days_quantiles,
        "approx_medians_by_label": late_delivery.approx_medians_by_label,
        "approx_distinct_people_by_state": late_delivery.approx_distinct_people_by_state,
        "validate_orders": quality.validate_orders,
        "validate_customers": quality.validate_customers,
        "validate_order_items": quality.validate_order_items,
        "validate_order_payments": quality.validate_order_payments,
        "validate_order_reviews": quality.validate_order_reviews,
        "validate_products": quality.validate_products,
        "validate_sellers": quality.validate_sellers,
        "validate_geolocation": quality.validate_geolocation,
        "validate_category_translation": quality.validate_category_translation,
        "validate_raw_catalog": quality.validate_raw_catalog,
        "validation_summary": quality.validation_summary,
        "top_validation_errors": quality.top_validation_errors,
        "enforce_orders_contract": quality.enforce_orders_contract,
        "declared_key_uniqueness": audit.declared_key_uniqueness,
        "relationship_audit": audit.relationship_audit,
        "order_fanout_stats": audit.order_fanout_stats,
        "repeat_customers": audit.repeat_customers,
        "untranslated_categories": audit.untranslated_categories,
        "zip_prefix_coverage": audit.zip_prefix_coverage,
        "preview_orders": audit.preview_orders,
        "orphan_item_rows": audit.orphan_item_rows,
        "order_status_counts": audit.order_status_counts,
        "raw_orders_profile": audit.raw_orders_profile,
        "zip_prefix_centroids": audit.zip_prefix_centroids,
        "zip_centroid_outlier_trim": audit.zip_centroid_outlier_trim,
        "stream_order_quarantine": streams.stream_order_quarantine,
        "stream_late_rate_by_month": streams.stream_late_rate_by_month,
        "stream_daily_deliveries": streams.stream_daily_deliveries,
        "stream_review_scores_by_day": streams.stream_review_scores_by_day,
        "stream_late_rate_by_state": streams.stream_late_rate_by_state,
        "stream_item_rollup_upsert": streams.stream_item_rollup_upsert,
        "stream_order_dataset_upsert": streams.stream_order_dataset_upsert,
        "order_timeline_audit": order_checks.order_timeline_audit,
        "order_payment_reconciliation": order_checks.order_payment_reconciliation,
        "seller_history_at_approval": order_features.seller_history_at_approval,
        "order_shipping_distance": order_features.order_shipping_distance,
        "canonical_city_names": order_features.canonical_city_names,
        "orders_from_change_feed": streams.orders_from_change_feed,
        "late_delivery_model_training": modelling.late_delivery_model_training,
        "late_risk_scoring": modelling.late_risk_scoring,
        "late_risk_factors": risk.late_risk_factors,
        "late_intervention_plan": risk.late_intervention_plan,
        "delivery_time_curves": trends.delivery_time_curves,
        "late_rate_change_points": trends.late_rate_change_points,
        "late_risk_by_zip_prefix": trends.late_risk_by_zip_prefix,
        "feature_associations": risk.feature_associations,
        "delivery_areas": patterns.delivery_areas,
        "category_baskets": patterns.category_baskets,
        "column_dependencies": patterns.column_dependencies,
}
