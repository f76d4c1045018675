"""Reference SQL for every query that has an exact SQL equivalent."""

from storepulse.queries import (
    ads,
    ingest,
    items,
    logins,
    marketing,
    operations,
    orders,
    pages,
    payments,
    shopping,
    traffic,
)

SQL_BY_QUERY = {
    items.hot_items: items.HOT_ITEMS_SQL,
    items.hot_items_sql: items.HOT_ITEMS_SQL,
    items.hot_items_stream: items.HOT_ITEMS_SQL,
    items.hot_items_sql_stream: items.HOT_ITEMS_SQL,
    items.item_view_counts: items.ITEM_VIEW_COUNTS_SQL,
    items.item_view_counts_stream: items.RANKED_VIEW_COUNTS_SQL,
    items.hot_items_from_topic: items.HOT_ITEMS_FROM_LINES_SQL,
    items.hot_items_per_category: items.HOT_ITEMS_PER_CATEGORY_SQL,
    items.hot_items_without_fraud: items.HOT_ITEMS_WITHOUT_FRAUD_SQL,
    items.rising_items: items.RISING_ITEMS_SQL,
    items.ranking_changelog: items.RANKING_CHANGELOG_SQL,
    items.leaderboard_text: items.LEADERBOARD_TEXT_SQL,
    items.leaderboard_text_stream: items.LEADERBOARD_TEXT_SQL,
    pages.hot_pages: pages.HOT_PAGES_SQL,
    pages.hot_pages_stream: pages.HOT_PAGES_SQL,
    pages.page_leaderboard_text: pages.PAGE_LEADERBOARD_TEXT_SQL,
    pages.page_leaderboard_text_stream: pages.PAGE_LEADERBOARD_TEXT_SQL,
    pages.hot_pages_allowed_lateness: pages.HOT_PAGES_ALLOWED_LATENESS_SQL,
    pages.hot_pages_revisions_stream: pages.RANKING_REVISIONS_SQL,
    pages.page_count_revisions: pages.PAGE_COUNT_REVISIONS_SQL,
    pages.request_floods: pages.REQUEST_FLOODS_SQL,
    traffic.page_views: traffic.PAGE_VIEWS_SQL,
    traffic.page_views_stream: traffic.PAGE_VIEWS_SQL,
    traffic.unique_visitors: traffic.UNIQUE_VISITORS_SQL,
    traffic.unique_visitors_stream: traffic.UNIQUE_VISITORS_SQL,
    traffic.sliding_unique_visitors: traffic.SLIDING_UNIQUE_VISITORS_SQL,
    traffic.hourly_traffic: traffic.HOURLY_TRAFFIC_SQL,
    traffic.visitor_retention: traffic.VISITOR_RETENTION_SQL,
    marketing.channel_counts_stream: marketing.CHANNEL_COUNTS_SQL,
    marketing.channel_counts: marketing.CHANNEL_REPORT_SQL,
    marketing.channel_funnel: marketing.CHANNEL_FUNNEL_SQL,
    ads.cap_ad_clicks: ads.BILLABLE_CLICKS_SQL,
    ads.cap_ad_clicks_stream: ads.BILLABLE_CLICKS_SQL,
    ads.click_limit_backtest: ads.CLICK_LIMIT_BACKTEST_SQL,
    ads.ad_blacklist: ads.AD_BLACKLIST_SQL,
    ads.ad_blacklist_stream: ads.AD_BLACKLIST_SQL,
    ads.ad_clicks_by_province: ads.AD_CLICKS_BY_PROVINCE_SQL,
    ads.ad_clicks_by_province_stream: ads.AD_CLICKS_BY_PROVINCE_SQL,
    ads.top_ads_per_province: ads.TOP_ADS_PER_PROVINCE_SQL,
    ads.ad_region_rollup: ads.AD_REGION_ROLLUP_SQL,
    ads.ad_purchase_attribution: ads.AD_PURCHASE_ATTRIBUTION_SQL,
    ads.lockstep_clickers: ads.LOCKSTEP_CLICKERS_SQL,
    logins.login_fail_bursts: logins.LOGIN_FAIL_BURSTS_SQL,
    logins.login_fail_bursts_stream: logins.BURST_ALERTS_SQL,
    logins.login_alert_text_stream: logins.LOGIN_WARNINGS_SQL,
    logins.login_fail_pairs: logins.LOGIN_FAIL_PAIRS_SQL,
    logins.login_fail_pairs_stream: logins.PAIR_ALERTS_SQL,
    logins.password_spray: logins.PASSWORD_SPRAY_SQL,
    logins.password_spray_stream: logins.PASSWORD_SPRAY_SQL,
    logins.account_takeover_suspects: logins.ACCOUNT_TAKEOVER_SUSPECTS_SQL,
    orders.order_status: orders.ORDER_STATUS_SQL,
    orders.order_status_stream: orders.ORDER_STATUS_SQL,
    orders.order_deadline_verdicts: orders.ORDER_DEADLINE_VERDICTS_SQL,
    orders.order_deadline_verdicts_stream: orders.ORDER_DEADLINE_VERDICTS_SQL,
    orders.order_payment_matches: orders.ORDER_PAYMENT_MATCHES_SQL,
    orders.order_payment_matches_stream: orders.ORDER_PAYMENT_MATCHES_SQL,
    orders.open_order_backlog: orders.OPEN_ORDER_BACKLOG_SQL,
    orders.pay_latency_percentiles: orders.PAY_LATENCY_PERCENTILES_SQL,
    orders.order_timeout_spikes: orders.ORDER_TIMEOUT_SPIKES_SQL,
    payments.reconcile_transactions: payments.RECONCILE_TRANSACTIONS_SQL,
    payments.reconcile_transactions_stream: payments.RECONCILE_TRANSACTIONS_SQL,
    payments.match_transactions: payments.MATCH_TRANSACTIONS_SQL,
    payments.match_transactions_stream: payments.MATCH_TRANSACTIONS_SQL,
    payments.unmatched_pays: payments.UNMATCHED_PAYS_SQL,
    payments.unmatched_receipts: payments.UNMATCHED_RECEIPTS_SQL,
    payments.receipt_lag_quantiles: payments.RECEIPT_LAG_QUANTILES_SQL,
    payments.order_settlement: payments.ORDER_SETTLEMENT_SQL,
    payments.duplicate_payments: payments.DUPLICATE_PAYMENTS_SQL,
    payments.reconcile_csv_files: payments.CONTROL_TOTALS_SQL,
    shopping.quick_purchases: shopping.QUICK_PURCHASES_SQL,
    shopping.cart_abandonment: shopping.CART_OUTCOMES_SQL,
    shopping.cart_abandonment_stream: shopping.CART_OUTCOMES_SQL,
    shopping.purchase_funnel: shopping.PURCHASE_FUNNEL_SQL,
    shopping.user_sessions: shopping.USER_SESSIONS_SQL,
    shopping.user_sessions_stream: shopping.USER_SESSIONS_SQL,
    shopping.next_viewed_items: shopping.NEXT_VIEWED_ITEMS_SQL,
    ingest.read_csv_logs: ingest.ACCEPTED_LINES_SQL,
    ingest.csv_quarantine_stream: ingest.REJECTED_LINES_SQL,
    ingest.parse_access_log: ingest.PARSED_ACCESS_LOG_SQL,
    ingest.topic_messages: ingest.TOPIC_MESSAGES_SQL,
    ingest.behavior_dedup_stream: ingest.DISTINCT_BEHAVIOR_SQL,
    ingest.archive_compaction: ingest.ARCHIVED_BEHAVIOR_SQL,
    ingest.order_state_upsert: ingest.ORDER_STATE_SQL,
    ingest.item_daily_views_merge: ingest.ITEM_DAILY_VIEWS_SQL,
    operations.daily_report_backfill: operations.DAILY_REPORT_SQL,
    operations.account_profiles: operations.ACCOUNT_PROFILES_SQL,
    operations.alert_feed_stream: operations.ALERT_FEED_SQL,
    operations.disorder_audit: operations.DISORDER_AUDIT_SQL,
    operations.delays_needed: operations.REQUIRED_DELAYS_SQL,
    operations.late_logins: operations.LATE_LOGINS_SQL,
}
