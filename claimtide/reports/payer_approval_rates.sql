SELECT auth_sender, channel, strftime(answered_on, '%Y-%m') AS answer_month,
       count(*) AS decision_count,
       count(*) FILTER (payment_amt > 0) AS approved_count,
       count(*) FILTER (net_amt = payment_amt + patient_share) AS fully_approved_count,
       approved_count / decision_count AS approval_rate,
       fully_approved_count / decision_count AS full_approval_rate,
       coalesce(sum(net_amt), 0) AS net_total, coalesce(sum(payment_amt), 0) AS payment_total
FROM authorization_activities JOIN authorizations USING (auth_key)
GROUP BY auth_sender, channel, answer_month
