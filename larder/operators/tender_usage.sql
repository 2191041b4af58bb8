-- Use of each tender type across drawers, classed as cash, electronic, gift or other.
SELECT tt.id AS tender_type_id, tt.name,
       CASE WHEN tt.is_cash THEN 'cash' WHEN tt.tender_code IN (10, 13, 16, 19, 21) THEN 'electronic'
            WHEN tt.category = 'TENDER_GIFT_COUPON' THEN 'gift' ELSE 'other' END AS tender_group,
       count(DISTINCT dt.drawer_id) AS drawers, count(*) AS records, sum(dt.expected_amount) AS expected,
       sum(dt.counted_amount) AS counted, sum(dt.refund_amount) AS refunds,
       CAST(sum(dt.transaction_count) AS BIGINT) AS transactions
FROM drawer_tender dt JOIN tender_type tt ON tt.id = dt.tender_type_id
GROUP BY tt.id, tt.name, tt.is_cash, tt.tender_code, tt.category
