-- Daily ad clicks by the first failing validity rule.
SELECT substr(CAST(c.ts AS VARCHAR), 1, 8) AS day,
       CASE WHEN s.status IS NULL THEN 'unknown_status'
            WHEN coalesce(c.audit_spam_flag, false) THEN 'spam_flag'
            WHEN s.is_spam NOT IN (0, 2) THEN 'spam_status'
            WHEN s.type NOT IN ('Click', 'click') THEN 'not_click'
            ELSE 'valid' END AS reason,
       count(*) AS clicks
FROM ad_clicks c LEFT JOIN click_status s ON c.click_status = s.status
GROUP BY ALL
