SELECT vin, CAST(frame_time AS DATE) AS day, count(*) AS frames,
       max(max_cell_mv) AS max_cell_mv, min(min_cell_mv) AS min_cell_mv, max(spread_mv) AS max_spread_mv,
       count(*) FILTER (WHERE spread_mv > 300) AS frames_over_limit,
       max(max_probe_c) AS max_probe_c, min(min_probe_c) AS min_probe_c,
       min(insulation_ohm) AS min_insulation_ohm, min(soc) AS min_soc, max(soc) AS max_soc
FROM battery_frames WHERE frame_time IS NOT NULL
GROUP BY vin, CAST(frame_time AS DATE)
