WITH RECURSIVE uses AS (SELECT DISTINCT source, user_name, user_ad FROM personal_logins),
links AS MATERIALIZED (SELECT DISTINCT a.user_ad, b.user_ad AS other FROM uses a JOIN uses b USING (source, user_name)),
reach (user_ad, other) AS (
    SELECT user_ad, other FROM links
    UNION
    SELECT reach.user_ad, links.other FROM reach JOIN links ON links.user_ad = reach.other
)
SELECT DISTINCT source, user_name, cluster_name, count(DISTINCT (source, user_name)) OVER in_cluster AS accounts,
    count(DISTINCT user_ad) OVER in_cluster AS identities
FROM uses JOIN (SELECT user_ad, min(other) AS cluster_name FROM reach GROUP BY user_ad) USING (user_ad)
WINDOW in_cluster AS (PARTITION BY cluster_name)
