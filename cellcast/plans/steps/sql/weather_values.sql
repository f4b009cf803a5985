SELECT measure, v FROM race_weather UNPIVOT (v FOR measure IN (air_temp, track_temp, humidity)) WHERE isfinite(v)
