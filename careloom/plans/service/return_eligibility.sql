-- uses: counted_returns, return_policy_versions
WITH decided AS (
    SELECT interaction_id, prior_returns, policy_id, price,
           CASE WHEN day IS NULL OR purchased_on IS NULL OR day < purchased_on THEN 'invalid_dates'
                WHEN policy_id IS NULL THEN 'no_policy'
                WHEN day - purchased_on > if(defective, defective_window_days, window_days) THEN 'outside_window'
                WHEN prior_returns >= max_returns THEN 'too_many_returns'
                ELSE 'eligible' END AS reason,
           if(defective, 0, round(coalesce(fee_flat, 0) + coalesce(fee_pct, 0) * price::DECIMAL(20, 2) * 0.01, 2))
               AS charge
    FROM counted_returns
    LEFT JOIN return_policy_versions
        ON purchased_on >= last_updated AND purchased_on < coalesce(valid_to, DATE 'infinity')
)
SELECT interaction_id, prior_returns, policy_id, reason,
       if(reason = 'eligible' AND price IS NOT NULL, charge, NULL)::DECIMAL(12, 2) AS fee,
       if(reason = 'eligible' AND price IS NOT NULL, greatest(price - charge, 0), NULL)::DECIMAL(12, 2) AS refund
FROM decided
