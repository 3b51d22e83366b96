-- Pearson correlation of every ordered pair of event measures.
SELECT 'GoldsteinScale' AS measure_a, 'GoldsteinScale' AS measure_b, CASE WHEN count(*) FILTER (WHERE GoldsteinScale IS NOT NULL AND GoldsteinScale IS NOT NULL) >= 2 AND stddev_samp(GoldsteinScale::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND GoldsteinScale IS NOT NULL) > 0 THEN 1.0 END AS r FROM news_events
UNION ALL SELECT 'GoldsteinScale' AS measure_a, 'NumMentions' AS measure_b, CASE WHEN count(*) FILTER (WHERE GoldsteinScale IS NOT NULL AND NumMentions IS NOT NULL) >= 2 AND stddev_samp(GoldsteinScale::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND NumMentions IS NOT NULL) > 0 AND stddev_samp(NumMentions::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND NumMentions IS NOT NULL) > 0 THEN covar_samp(GoldsteinScale::DOUBLE, NumMentions::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND NumMentions IS NOT NULL) / (stddev_samp(GoldsteinScale::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND NumMentions IS NOT NULL) * stddev_samp(NumMentions::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND NumMentions IS NOT NULL)) END AS r FROM news_events
UNION ALL SELECT 'GoldsteinScale' AS measure_a, 'NumSources' AS measure_b, CASE WHEN count(*) FILTER (WHERE GoldsteinScale IS NOT NULL AND NumSources IS NOT NULL) >= 2 AND stddev_samp(GoldsteinScale::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND NumSources IS NOT NULL) > 0 AND stddev_samp(NumSources::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND NumSources IS NOT NULL) > 0 THEN covar_samp(GoldsteinScale::DOUBLE, NumSources::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND NumSources IS NOT NULL) / (stddev_samp(GoldsteinScale::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND NumSources IS NOT NULL) * stddev_samp(NumSources::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND NumSources IS NOT NULL)) END AS r FROM news_events
UNION ALL SELECT 'GoldsteinScale' AS measure_a, 'NumArticles' AS measure_b, CASE WHEN count(*) FILTER (WHERE GoldsteinScale IS NOT NULL AND NumArticles IS NOT NULL) >= 2 AND stddev_samp(GoldsteinScale::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND NumArticles IS NOT NULL) > 0 AND stddev_samp(NumArticles::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND NumArticles IS NOT NULL) > 0 THEN covar_samp(GoldsteinScale::DOUBLE, NumArticles::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND NumArticles IS NOT NULL) / (stddev_samp(GoldsteinScale::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND NumArticles IS NOT NULL) * stddev_samp(NumArticles::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND NumArticles IS NOT NULL)) END AS r FROM news_events
UNION ALL SELECT 'GoldsteinScale' AS measure_a, 'AvgTone' AS measure_b, CASE WHEN count(*) FILTER (WHERE GoldsteinScale IS NOT NULL AND AvgTone IS NOT NULL) >= 2 AND stddev_samp(GoldsteinScale::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND AvgTone IS NOT NULL) > 0 AND stddev_samp(AvgTone::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND AvgTone IS NOT NULL) > 0 THEN covar_samp(GoldsteinScale::DOUBLE, AvgTone::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND AvgTone IS NOT NULL) / (stddev_samp(GoldsteinScale::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND AvgTone IS NOT NULL) * stddev_samp(AvgTone::DOUBLE) FILTER (WHERE GoldsteinScale IS NOT NULL AND AvgTone IS NOT NULL)) END AS r FROM news_events
UNION ALL SELECT 'NumMentions' AS measure_a, 'GoldsteinScale' AS measure_b, CASE WHEN count(*) FILTER (WHERE NumMentions IS NOT NULL AND GoldsteinScale IS NOT NULL) >= 2 AND stddev_samp(NumMentions::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND GoldsteinScale IS NOT NULL) > 0 AND stddev_samp(GoldsteinScale::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND GoldsteinScale IS NOT NULL) > 0 THEN covar_samp(NumMentions::DOUBLE, GoldsteinScale::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND GoldsteinScale IS NOT NULL) / (stddev_samp(NumMentions::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND GoldsteinScale IS NOT NULL) * stddev_samp(GoldsteinScale::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND GoldsteinScale IS NOT NULL)) END AS r FROM news_events
UNION ALL SELECT 'NumMentions' AS measure_a, 'NumMentions' AS measure_b, CASE WHEN count(*) FILTER (WHERE NumMentions IS NOT NULL AND NumMentions IS NOT NULL) >= 2 AND stddev_samp(NumMentions::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND NumMentions IS NOT NULL) > 0 THEN 1.0 END AS r FROM news_events
UNION ALL SELECT 'NumMentions' AS measure_a, 'NumSources' AS measure_b, CASE WHEN count(*) FILTER (WHERE NumMentions IS NOT NULL AND NumSources IS NOT NULL) >= 2 AND stddev_samp(NumMentions::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND NumSources IS NOT NULL) > 0 AND stddev_samp(NumSources::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND NumSources IS NOT NULL) > 0 THEN covar_samp(NumMentions::DOUBLE, NumSources::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND NumSources IS NOT NULL) / (stddev_samp(NumMentions::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND NumSources IS NOT NULL) * stddev_samp(NumSources::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND NumSources IS NOT NULL)) END AS r FROM news_events
UNION ALL SELECT 'NumMentions' AS measure_a, 'NumArticles' AS measure_b, CASE WHEN count(*) FILTER (WHERE NumMentions IS NOT NULL AND NumArticles IS NOT NULL) >= 2 AND stddev_samp(NumMentions::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND NumArticles IS NOT NULL) > 0 AND stddev_samp(NumArticles::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND NumArticles IS NOT NULL) > 0 THEN covar_samp(NumMentions::DOUBLE, NumArticles::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND NumArticles IS NOT NULL) / (stddev_samp(NumMentions::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND NumArticles IS NOT NULL) * stddev_samp(NumArticles::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND NumArticles IS NOT NULL)) END AS r FROM news_events
UNION ALL SELECT 'NumMentions' AS measure_a, 'AvgTone' AS measure_b, CASE WHEN count(*) FILTER (WHERE NumMentions IS NOT NULL AND AvgTone IS NOT NULL) >= 2 AND stddev_samp(NumMentions::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND AvgTone IS NOT NULL) > 0 AND stddev_samp(AvgTone::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND AvgTone IS NOT NULL) > 0 THEN covar_samp(NumMentions::DOUBLE, AvgTone::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND AvgTone IS NOT NULL) / (stddev_samp(NumMentions::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND AvgTone IS NOT NULL) * stddev_samp(AvgTone::DOUBLE) FILTER (WHERE NumMentions IS NOT NULL AND AvgTone IS NOT NULL)) END AS r FROM news_events
UNION ALL SELECT 'NumSources' AS measure_a, 'GoldsteinScale' AS measure_b, CASE WHEN count(*) FILTER (WHERE NumSources IS NOT NULL AND GoldsteinScale IS NOT NULL) >= 2 AND stddev_samp(NumSources::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND GoldsteinScale IS NOT NULL) > 0 AND stddev_samp(GoldsteinScale::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND GoldsteinScale IS NOT NULL) > 0 THEN covar_samp(NumSources::DOUBLE, GoldsteinScale::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND GoldsteinScale IS NOT NULL) / (stddev_samp(NumSources::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND GoldsteinScale IS NOT NULL) * stddev_samp(GoldsteinScale::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND GoldsteinScale IS NOT NULL)) END AS r FROM news_events
UNION ALL SELECT 'NumSources' AS measure_a, 'NumMentions' AS measure_b, CASE WHEN count(*) FILTER (WHERE NumSources IS NOT NULL AND NumMentions IS NOT NULL) >= 2 AND stddev_samp(NumSources::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND NumMentions IS NOT NULL) > 0 AND stddev_samp(NumMentions::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND NumMentions IS NOT NULL) > 0 THEN covar_samp(NumSources::DOUBLE, NumMentions::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND NumMentions IS NOT NULL) / (stddev_samp(NumSources::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND NumMentions IS NOT NULL) * stddev_samp(NumMentions::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND NumMentions IS NOT NULL)) END AS r FROM news_events
UNION ALL SELECT 'NumSources' AS measure_a, 'NumSources' AS measure_b, CASE WHEN count(*) FILTER (WHERE NumSources IS NOT NULL AND NumSources IS NOT NULL) >= 2 AND stddev_samp(NumSources::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND NumSources IS NOT NULL) > 0 THEN 1.0 END AS r FROM news_events
UNION ALL SELECT 'NumSources' AS measure_a, 'NumArticles' AS measure_b, CASE WHEN count(*) FILTER (WHERE NumSources IS NOT NULL AND NumArticles IS NOT NULL) >= 2 AND stddev_samp(NumSources::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND NumArticles IS NOT NULL) > 0 AND stddev_samp(NumArticles::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND NumArticles IS NOT NULL) > 0 THEN covar_samp(NumSources::DOUBLE, NumArticles::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND NumArticles IS NOT NULL) / (stddev_samp(NumSources::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND NumArticles IS NOT NULL) * stddev_samp(NumArticles::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND NumArticles IS NOT NULL)) END AS r FROM news_events
UNION ALL SELECT 'NumSources' AS measure_a, 'AvgTone' AS measure_b, CASE WHEN count(*) FILTER (WHERE NumSources IS NOT NULL AND AvgTone IS NOT NULL) >= 2 AND stddev_samp(NumSources::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND AvgTone IS NOT NULL) > 0 AND stddev_samp(AvgTone::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND AvgTone IS NOT NULL) > 0 THEN covar_samp(NumSources::DOUBLE, AvgTone::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND AvgTone IS NOT NULL) / (stddev_samp(NumSources::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND AvgTone IS NOT NULL) * stddev_samp(AvgTone::DOUBLE) FILTER (WHERE NumSources IS NOT NULL AND AvgTone IS NOT NULL)) END AS r FROM news_events
UNION ALL SELECT 'NumArticles' AS measure_a, 'GoldsteinScale' AS measure_b, CASE WHEN count(*) FILTER (WHERE NumArticles IS NOT NULL AND GoldsteinScale IS NOT NULL) >= 2 AND stddev_samp(NumArticles::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND GoldsteinScale IS NOT NULL) > 0 AND stddev_samp(GoldsteinScale::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND GoldsteinScale IS NOT NULL) > 0 THEN covar_samp(NumArticles::DOUBLE, GoldsteinScale::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND GoldsteinScale IS NOT NULL) / (stddev_samp(NumArticles::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND GoldsteinScale IS NOT NULL) * stddev_samp(GoldsteinScale::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND GoldsteinScale IS NOT NULL)) END AS r FROM news_events
UNION ALL SELECT 'NumArticles' AS measure_a, 'NumMentions' AS measure_b, CASE WHEN count(*) FILTER (WHERE NumArticles IS NOT NULL AND NumMentions IS NOT NULL) >= 2 AND stddev_samp(NumArticles::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND NumMentions IS NOT NULL) > 0 AND stddev_samp(NumMentions::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND NumMentions IS NOT NULL) > 0 THEN covar_samp(NumArticles::DOUBLE, NumMentions::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND NumMentions IS NOT NULL) / (stddev_samp(NumArticles::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND NumMentions IS NOT NULL) * stddev_samp(NumMentions::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND NumMentions IS NOT NULL)) END AS r FROM news_events
UNION ALL SELECT 'NumArticles' AS measure_a, 'NumSources' AS measure_b, CASE WHEN count(*) FILTER (WHERE NumArticles IS NOT NULL AND NumSources IS NOT NULL) >= 2 AND stddev_samp(NumArticles::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND NumSources IS NOT NULL) > 0 AND stddev_samp(NumSources::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND NumSources IS NOT NULL) > 0 THEN covar_samp(NumArticles::DOUBLE, NumSources::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND NumSources IS NOT NULL) / (stddev_samp(NumArticles::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND NumSources IS NOT NULL) * stddev_samp(NumSources::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND NumSources IS NOT NULL)) END AS r FROM news_events
UNION ALL SELECT 'NumArticles' AS measure_a, 'NumArticles' AS measure_b, CASE WHEN count(*) FILTER (WHERE NumArticles IS NOT NULL AND NumArticles IS NOT NULL) >= 2 AND stddev_samp(NumArticles::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND NumArticles IS NOT NULL) > 0 THEN 1.0 END AS r FROM news_events
UNION ALL SELECT 'NumArticles' AS measure_a, 'AvgTone' AS measure_b, CASE WHEN count(*) FILTER (WHERE NumArticles IS NOT NULL AND AvgTone IS NOT NULL) >= 2 AND stddev_samp(NumArticles::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND AvgTone IS NOT NULL) > 0 AND stddev_samp(AvgTone::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND AvgTone IS NOT NULL) > 0 THEN covar_samp(NumArticles::DOUBLE, AvgTone::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND AvgTone IS NOT NULL) / (stddev_samp(NumArticles::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND AvgTone IS NOT NULL) * stddev_samp(AvgTone::DOUBLE) FILTER (WHERE NumArticles IS NOT NULL AND AvgTone IS NOT NULL)) END AS r FROM news_events
UNION ALL SELECT 'AvgTone' AS measure_a, 'GoldsteinScale' AS measure_b, CASE WHEN count(*) FILTER (WHERE AvgTone IS NOT NULL AND GoldsteinScale IS NOT NULL) >= 2 AND stddev_samp(AvgTone::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND GoldsteinScale IS NOT NULL) > 0 AND stddev_samp(GoldsteinScale::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND GoldsteinScale IS NOT NULL) > 0 THEN covar_samp(AvgTone::DOUBLE, GoldsteinScale::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND GoldsteinScale IS NOT NULL) / (stddev_samp(AvgTone::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND GoldsteinScale IS NOT NULL) * stddev_samp(GoldsteinScale::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND GoldsteinScale IS NOT NULL)) END AS r FROM news_events
UNION ALL SELECT 'AvgTone' AS measure_a, 'NumMentions' AS measure_b, CASE WHEN count(*) FILTER (WHERE AvgTone IS NOT NULL AND NumMentions IS NOT NULL) >= 2 AND stddev_samp(AvgTone::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND NumMentions IS NOT NULL) > 0 AND stddev_samp(NumMentions::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND NumMentions IS NOT NULL) > 0 THEN covar_samp(AvgTone::DOUBLE, NumMentions::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND NumMentions IS NOT NULL) / (stddev_samp(AvgTone::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND NumMentions IS NOT NULL) * stddev_samp(NumMentions::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND NumMentions IS NOT NULL)) END AS r FROM news_events
UNION ALL SELECT 'AvgTone' AS measure_a, 'NumSources' AS measure_b, CASE WHEN count(*) FILTER (WHERE AvgTone IS NOT NULL AND NumSources IS NOT NULL) >= 2 AND stddev_samp(AvgTone::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND NumSources IS NOT NULL) > 0 AND stddev_samp(NumSources::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND NumSources IS NOT NULL) > 0 THEN covar_samp(AvgTone::DOUBLE, NumSources::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND NumSources IS NOT NULL) / (stddev_samp(AvgTone::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND NumSources IS NOT NULL) * stddev_samp(NumSources::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND NumSources IS NOT NULL)) END AS r FROM news_events
UNION ALL SELECT 'AvgTone' AS measure_a, 'NumArticles' AS measure_b, CASE WHEN count(*) FILTER (WHERE AvgTone IS NOT NULL AND NumArticles IS NOT NULL) >= 2 AND stddev_samp(AvgTone::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND NumArticles IS NOT NULL) > 0 AND stddev_samp(NumArticles::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND NumArticles IS NOT NULL) > 0 THEN covar_samp(AvgTone::DOUBLE, NumArticles::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND NumArticles IS NOT NULL) / (stddev_samp(AvgTone::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND NumArticles IS NOT NULL) * stddev_samp(NumArticles::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND NumArticles IS NOT NULL)) END AS r FROM news_events
UNION ALL SELECT 'AvgTone' AS measure_a, 'AvgTone' AS measure_b, CASE WHEN count(*) FILTER (WHERE AvgTone IS NOT NULL AND AvgTone IS NOT NULL) >= 2 AND stddev_samp(AvgTone::DOUBLE) FILTER (WHERE AvgTone IS NOT NULL AND AvgTone IS NOT NULL) > 0 THEN 1.0 END AS r FROM news_events
