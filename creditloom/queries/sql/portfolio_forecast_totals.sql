-- uses: portfolio_forecast
SELECT
    book_id,
    sum(total_forecast)::DECIMAL(18, 2) AS portfolio_total,
    '$' || CASE
        WHEN abs(portfolio_total) >= 1000000 THEN round(sum(total_forecast) * 0.000001, 2) || 'M'
        WHEN abs(portfolio_total) >= 1000 THEN round(sum(total_forecast) * 0.001, 1) || 'K'
        ELSE round(portfolio_total)::TEXT
    END AS total_text,
    (count(*) FILTER (status = 'Surplus'))::INT AS surplus_segments,
    (count(*) FILTER (status = 'Deficit'))::INT AS deficit_segments,
    array_to_string(list(segment_id ORDER BY segment_rank)[:3], ',') AS top_segments,
    array_to_string(list(segment_id ORDER BY total_forecast, segment_id)[:3], ',')
        AS bottom_segments
FROM portfolio_forecast
GROUP BY book_id
