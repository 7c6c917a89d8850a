-- Rows and the control total of each customer sheet.
-- uses: lines_by_age, lines_by_age_group, registered_customer_lines, card_holder_counts
-- uses: lines_by_card, units_by_card, purchases_by_gender, purchases_by_age_group
-- uses: purchases_by_gender_and_category, purchases_by_age_group_and_category
SELECT sheet, row_count, total::BIGINT AS total
FROM (
    SELECT 'customer_age', count(*), sum(no_of_customers) FROM lines_by_age
    UNION ALL
    SELECT 'customer_age_groups', count(*), sum(no_of_customers) FROM lines_by_age_group
    UNION ALL
    SELECT
        'trans_with_registered_clients', count(*),
        sum(no_of_transactions_with_registered_customers)
    FROM registered_customer_lines
    UNION ALL
    SELECT 'loyalty_card_holders', count(*), sum(no_of_loyalty_card_holders) FROM card_holder_counts
    UNION ALL
    SELECT 'transactions_loyalty_card', count(*), sum(no_of_transactions) FROM lines_by_card
    UNION ALL
    SELECT 'products_loyalty_card', count(*), sum(no_of_products) FROM units_by_card
    UNION ALL
    SELECT 'prod_trans_gender', count(*), sum(no_of_products) FROM purchases_by_gender
    UNION ALL
    SELECT 'query_prod_trans_age_groups', count(*), sum(no_of_products) FROM purchases_by_age_group
    UNION ALL
    SELECT 'prod_trans_gender_cat', count(*), sum(no_of_products)
    FROM purchases_by_gender_and_category
    UNION ALL
    SELECT 'prod_trans_age_g_cat', count(*), sum(no_of_products)
    FROM purchases_by_age_group_and_category
) AS sheets (sheet, row_count, total)
