SELECT round(avg(latitude), 4) AS center_latitude, round(avg(longitude), 4) AS center_longitude,
    round(max(latitude) - min(latitude), 4) AS latitude_range,
    round(max(longitude) - min(longitude), 4) AS longitude_range,
    round(stddev_samp(latitude), 4) AS latitude_spread,
    round(stddev_samp(longitude), 4) AS longitude_spread
FROM usable
