airlines AS (
  SELECT OP_UNIQUE_CARRIER AS op_unique_carrier,
         min(CARRIER_NAME) AS carrier_name
  FROM carrier_decode
  WHERE OP_UNIQUE_CARRIER IS NOT NULL AND CARRIER_NAME IS NOT NULL
  GROUP BY OP_UNIQUE_CARRIER
),
airport_names AS (
  SELECT ORIGIN_AIRPORT_ID AS origin_airport_id,
         min({'d': DISPLAY_AIRPORT_NAME, 'c': ORIGIN_CITY_NAME, 'n': NAME}) AS l
  FROM airport_list
  WHERE ORIGIN_AIRPORT_ID IS NOT NULL
  GROUP BY ORIGIN_AIRPORT_ID
),
positions AS (
  SELECT ORIGIN_AIRPORT_ID AS origin_airport_id,
         CASE WHEN isnan(LATITUDE) THEN NULL ELSE LATITUDE END AS lat,
         CASE WHEN isnan(LONGITUDE) THEN NULL ELSE LONGITUDE END AS lon
  FROM airport_coords
  WHERE ORIGIN_AIRPORT_ID IS NOT NULL
),
airport_positions AS (
  SELECT origin_airport_id,
         arg_min({'lat': lat, 'lon': lon},
                 {'nulls': (lat IS NULL)::INT + (lon IS NULL)::INT,
                  'k0': coalesce(lat, -1.0e308), 'k1': coalesce(lon, -1.0e308)}) AS p
  FROM positions
  GROUP BY origin_airport_id
),
airports AS (
  SELECT n.origin_airport_id,
         n.l.d AS display_airport_name,
         n.l.c AS origin_city_name,
         n.l.n AS name,
         TRY_CAST(p.p.lat AS DECIMAL(10, 8)) AS latitude,
         TRY_CAST(p.p.lon AS DECIMAL(11, 8)) AS longitude
  FROM airport_names n LEFT JOIN airport_positions p USING (origin_airport_id)
),
station_days AS (
  SELECT s.NAME,
         coalesce(try_strptime(s.DATE, '%Y-%m-%d'), try_strptime(s.DATE, '%m/%d/%Y'))::DATE AS weather_date,
         CASE WHEN isnan(PRCP) THEN NULL ELSE PRCP END AS prcp,
         CASE WHEN isnan(SNOW) THEN NULL ELSE SNOW END AS snow,
         CASE WHEN isnan(SNWD) THEN NULL ELSE SNWD END AS snwd,
         CASE WHEN isnan(TMAX) THEN NULL ELSE TMAX END AS tmax,
         CASE WHEN isnan(AWND) THEN NULL ELSE AWND END AS awnd
  FROM station_weather s
),
airport_weather AS (
  SELECT a.origin_airport_id, d.weather_date,
         arg_min({'prcp': d.prcp, 'snow': d.snow, 'snwd': d.snwd, 'tmax': d.tmax, 'awnd': d.awnd},
                 {'nulls': (d.prcp IS NULL)::INT + (d.snow IS NULL)::INT + (d.snwd IS NULL)::INT
                           + (d.tmax IS NULL)::INT + (d.awnd IS NULL)::INT,
                  'k0': coalesce(d.prcp, -1.0e308), 'k1': coalesce(d.snow, -1.0e308),
                  'k2': coalesce(d.snwd, -1.0e308), 'k3': coalesce(d.tmax, -1.0e308),
                  'k4': coalesce(d.awnd, -1.0e308)}) AS w
  FROM station_days d
  JOIN (SELECT DISTINCT ORIGIN_AIRPORT_ID AS origin_airport_id, NAME
        FROM airport_list WHERE ORIGIN_AIRPORT_ID IS NOT NULL AND NAME IS NOT NULL) a
    ON d.NAME = a.NAME
  WHERE d.weather_date IS NOT NULL
  GROUP BY a.origin_airport_id, d.weather_date
),
records AS (
  SELECT r.*,
         try_strptime(printf('2019-%02d-%02d', r.MONTH, r.DAY_OF_MONTH), '%Y-%m-%d')::DATE AS flight_date
  FROM ontime_reporting r
  WHERE r.OP_UNIQUE_CARRIER IS NOT NULL AND r.ORIGIN_AIRPORT_ID IS NOT NULL AND r.DEST_AIRPORT_ID IS NOT NULL
    AND r.OP_UNIQUE_CARRIER IN (SELECT op_unique_carrier FROM airlines)
    AND r.ORIGIN_AIRPORT_ID IN (SELECT origin_airport_id FROM airports)
    AND r.DEST_AIRPORT_ID IN (SELECT origin_airport_id FROM airports)
),
flights AS (
  SELECT r.MONTH::INT AS month, r.DAY_OF_MONTH::INT AS day_of_month, r.DAY_OF_WEEK::INT AS day_of_week,
         r.OP_UNIQUE_CARRIER AS op_unique_carrier, r.TAIL_NUM AS tail_num,
         r.OP_CARRIER_FL_NUM::INT AS op_carrier_fl_num,
         r.ORIGIN_AIRPORT_ID::INT AS origin_airport_id, r.ORIGIN AS origin, r.ORIGIN_CITY_NAME AS origin_city_name,
         r.DEST_AIRPORT_ID::INT AS dest_airport_id, r.DEST AS dest, r.DEST_CITY_NAME AS dest_city_name,
         r.CRS_DEP_TIME::INT AS crs_dep_time, r.DEP_TIME::INT AS dep_time,
         CASE WHEN isnan(r.DEP_DELAY_NEW) THEN NULL ELSE r.DEP_DELAY_NEW END AS dep_delay_new,
         CAST(trunc(CASE WHEN isnan(r.DEP_DEL15) THEN NULL ELSE r.DEP_DEL15 END) AS INT) AS dep_del15,
         r.DEP_TIME_BLK AS dep_time_blk, r.CRS_ARR_TIME::INT AS crs_arr_time, r.ARR_TIME::INT AS arr_time,
         CASE WHEN isnan(r.ARR_DELAY_NEW) THEN NULL ELSE r.ARR_DELAY_NEW END AS arr_delay_new,
         r.ARR_TIME_BLK AS arr_time_blk,
         CAST(trunc(CASE WHEN isnan(r.CANCELLED) THEN NULL ELSE r.CANCELLED END) AS INT) AS cancelled,
         r.CANCELLATION_CODE AS cancellation_code,
         CASE WHEN isnan(r.CRS_ELAPSED_TIME) THEN NULL ELSE r.CRS_ELAPSED_TIME END AS crs_elapsed_time,
         CASE WHEN isnan(r.ACTUAL_ELAPSED_TIME) THEN NULL ELSE r.ACTUAL_ELAPSED_TIME END AS actual_elapsed_time,
         CASE WHEN isnan(r.DISTANCE) THEN NULL ELSE r.DISTANCE END AS distance,
         r.DISTANCE_GROUP::INT AS distance_group,
         CASE WHEN isnan(r.CARRIER_DELAY) THEN NULL ELSE r.CARRIER_DELAY END AS carrier_delay,
         CASE WHEN isnan(r.WEATHER_DELAY) THEN NULL ELSE r.WEATHER_DELAY END AS weather_delay,
         CASE WHEN isnan(r.NAS_DELAY) THEN NULL ELSE r.NAS_DELAY END AS nas_delay,
         CASE WHEN isnan(r.SECURITY_DELAY) THEN NULL ELSE r.SECURITY_DELAY END AS security_delay,
         CASE WHEN isnan(r.LATE_AIRCRAFT_DELAY) THEN NULL ELSE r.LATE_AIRCRAFT_DELAY END AS late_aircraft_delay,
         w.w.prcp AS prcp, w.w.snow AS snow, w.w.snwd AS snwd, w.w.tmax AS tmax, w.w.awnd AS awnd,
         r.flight_date
  FROM records r
  LEFT JOIN airport_weather w
    ON w.origin_airport_id = r.ORIGIN_AIRPORT_ID AND w.weather_date = r.flight_date
)
