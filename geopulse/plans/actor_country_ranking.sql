-- The 20 actor countries with the highest mean Goldstein score.
SELECT row_number() OVER (ORDER BY mean_goldstein DESC, actor_country ASC)::INT AS rank, *
FROM (SELECT Actor1CountryCode AS actor_country, avg(GoldsteinScale) AS mean_goldstein, count(*) AS events
      FROM news_events WHERE Actor1CountryCode IS NOT NULL AND GoldsteinScale IS NOT NULL
      GROUP BY Actor1CountryCode ORDER BY mean_goldstein DESC, actor_country ASC LIMIT 20) t
