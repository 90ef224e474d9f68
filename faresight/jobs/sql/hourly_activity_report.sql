-- hourly_activity_report: DuckDB statement over the raw tables registered as views.
WITH trips AS (
  SELECT * FROM yellow_2021_12
  UNION ALL BY NAME SELECT * FROM yellow_2022_01
  UNION ALL BY NAME SELECT * FROM yellow_2022_02
), input AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, PULocationID, tip_amount, payment_type
  FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2021-12-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01 00:00:00'
    AND payment_type BETWEEN 1 AND 6 AND PULocationID BETWEEN 1 AND 265 AND tip_amount IS NOT NULL
), stats AS (
  SELECT hour, count(*) AS n, avg(tip_amount) AS avg_tip, stddev_pop(tip_amount) AS sd FROM input GROUP BY hour
), pay AS (
  SELECT hour, payment_type FROM (
    SELECT hour, payment_type, row_number() OVER (PARTITION BY hour ORDER BY count(*) DESC, payment_type) AS rn
    FROM input GROUP BY hour, payment_type
  ) WHERE rn = 1
), z AS (
  SELECT i.hour, i.PULocationID,
         rtrim(rtrim(printf('%.6f', count(*) / any_value(s.n)), '0'), '.') AS share_text
  FROM input i JOIN stats s USING (hour) GROUP BY i.hour, i.PULocationID
)
SELECT strftime(s.hour, '%Y-%m-%d.%H:00') AS hour, any_value(s.avg_tip) AS avgTip, any_value(s.sd) AS stdDevTip,
       any_value(p.payment_type) AS popPayment,
       coalesce(max(CASE WHEN z.PULocationID = 1 THEN z.share_text END), '0') AS perc_PU1,
       coalesce(max(CASE WHEN z.PULocationID = 2 THEN z.share_text END), '0') AS perc_PU2,
       coalesce(max(CASE WHEN z.PULocationID = 3 THEN z.share_text END), '0') AS perc_PU3,
       coalesce(max(CASE WHEN z.PULocationID = 4 THEN z.share_text END), '0') AS perc_PU4,
       coalesce(max(CASE WHEN z.PULocationID = 5 THEN z.share_text END), '0') AS perc_PU5,
       coalesce(max(CASE WHEN z.PULocationID = 6 THEN z.share_text END), '0') AS perc_PU6,
       coalesce(max(CASE WHEN z.PULocationID = 7 THEN z.share_text END), '0') AS perc_PU7,
       coalesce(max(CASE WHEN z.PULocationID = 8 THEN z.share_text END), '0') AS perc_PU8,
       coalesce(max(CASE WHEN z.PULocationID = 9 THEN z.share_text END), '0') AS perc_PU9,
       coalesce(max(CASE WHEN z.PULocationID = 10 THEN z.share_text END), '0') AS perc_PU10,
       coalesce(max(CASE WHEN z.PULocationID = 11 THEN z.share_text END), '0') AS perc_PU11,
       coalesce(max(CASE WHEN z.PULocationID = 12 THEN z.share_text END), '0') AS perc_PU12,
       coalesce(max(CASE WHEN z.PULocationID = 13 THEN z.share_text END), '0') AS perc_PU13,
       coalesce(max(CASE WHEN z.PULocationID = 14 THEN z.share_text END), '0') AS perc_PU14,
       coalesce(max(CASE WHEN z.PULocationID = 15 THEN z.share_text END), '0') AS perc_PU15,
       coalesce(max(CASE WHEN z.PULocationID = 16 THEN z.share_text END), '0') AS perc_PU16,
       coalesce(max(CASE WHEN z.PULocationID = 17 THEN z.share_text END), '0') AS perc_PU17,
       coalesce(max(CASE WHEN z.PULocationID = 18 THEN z.share_text END), '0') AS perc_PU18,
       coalesce(max(CASE WHEN z.PULocationID = 19 THEN z.share_text END), '0') AS perc_PU19,
       coalesce(max(CASE WHEN z.PULocationID = 20 THEN z.share_text END), '0') AS perc_PU20,
       coalesce(max(CASE WHEN z.PULocationID = 21 THEN z.share_text END), '0') AS perc_PU21,
       coalesce(max(CASE WHEN z.PULocationID = 22 THEN z.share_text END), '0') AS perc_PU22,
       coalesce(max(CASE WHEN z.PULocationID = 23 THEN z.share_text END), '0') AS perc_PU23,
       coalesce(max(CASE WHEN z.PULocationID = 24 THEN z.share_text END), '0') AS perc_PU24,
       coalesce(max(CASE WHEN z.PULocationID = 25 THEN z.share_text END), '0') AS perc_PU25,
       coalesce(max(CASE WHEN z.PULocationID = 26 THEN z.share_text END), '0') AS perc_PU26,
       coalesce(max(CASE WHEN z.PULocationID = 27 THEN z.share_text END), '0') AS perc_PU27,
       coalesce(max(CASE WHEN z.PULocationID = 28 THEN z.share_text END), '0') AS perc_PU28,
       coalesce(max(CASE WHEN z.PULocationID = 29 THEN z.share_text END), '0') AS perc_PU29,
       coalesce(max(CASE WHEN z.PULocationID = 30 THEN z.share_text END), '0') AS perc_PU30,
       coalesce(max(CASE WHEN z.PULocationID = 31 THEN z.share_text END), '0') AS perc_PU31,
       coalesce(max(CASE WHEN z.PULocationID = 32 THEN z.share_text END), '0') AS perc_PU32,
       coalesce(max(CASE WHEN z.PULocationID = 33 THEN z.share_text END), '0') AS perc_PU33,
       coalesce(max(CASE WHEN z.PULocationID = 34 THEN z.share_text END), '0') AS perc_PU34,
       coalesce(max(CASE WHEN z.PULocationID = 35 THEN z.share_text END), '0') AS perc_PU35,
       coalesce(max(CASE WHEN z.PULocationID = 36 THEN z.share_text END), '0') AS perc_PU36,
       coalesce(max(CASE WHEN z.PULocationID = 37 THEN z.share_text END), '0') AS perc_PU37,
       coalesce(max(CASE WHEN z.PULocationID = 38 THEN z.share_text END), '0') AS perc_PU38,
       coalesce(max(CASE WHEN z.PULocationID = 39 THEN z.share_text END), '0') AS perc_PU39,
       coalesce(max(CASE WHEN z.PULocationID = 40 THEN z.share_text END), '0') AS perc_PU40,
       coalesce(max(CASE WHEN z.PULocationID = 41 THEN z.share_text END), '0') AS perc_PU41,
       coalesce(max(CASE WHEN z.PULocationID = 42 THEN z.share_text END), '0') AS perc_PU42,
       coalesce(max(CASE WHEN z.PULocationID = 43 THEN z.share_text END), '0') AS perc_PU43,
       coalesce(max(CASE WHEN z.PULocationID = 44 THEN z.share_text END), '0') AS perc_PU44,
       coalesce(max(CASE WHEN z.PULocationID = 45 THEN z.share_text END), '0') AS perc_PU45,
       coalesce(max(CASE WHEN z.PULocationID = 46 THEN z.share_text END), '0') AS perc_PU46,
       coalesce(max(CASE WHEN z.PULocationID = 47 THEN z.share_text END), '0') AS perc_PU47,
       coalesce(max(CASE WHEN z.PULocationID = 48 THEN z.share_text END), '0') AS perc_PU48,
       coalesce(max(CASE WHEN z.PULocationID = 49 THEN z.share_text END), '0') AS perc_PU49,
       coalesce(max(CASE WHEN z.PULocationID = 50 THEN z.share_text END), '0') AS perc_PU50,
       coalesce(max(CASE WHEN z.PULocationID = 51 THEN z.share_text END), '0') AS perc_PU51,
       coalesce(max(CASE WHEN z.PULocationID = 52 THEN z.share_text END), '0') AS perc_PU52,
       coalesce(max(CASE WHEN z.PULocationID = 53 THEN z.share_text END), '0') AS perc_PU53,
       coalesce(max(CASE WHEN z.PULocationID = 54 THEN z.share_text END), '0') AS perc_PU54,
       coalesce(max(CASE WHEN z.PULocationID = 55 THEN z.share_text END), '0') AS perc_PU55,
       coalesce(max(CASE WHEN z.PULocationID = 56 THEN z.share_text END), '0') AS perc_PU56,
       coalesce(max(CASE WHEN z.PULocationID = 57 THEN z.share_text END), '0') AS perc_PU57,
       coalesce(max(CASE WHEN z.PULocationID = 58 THEN z.share_text END), '0') AS perc_PU58,
       coalesce(max(CASE WHEN z.PULocationID = 59 THEN z.share_text END), '0') AS perc_PU59,
       coalesce(max(CASE WHEN z.PULocationID = 60 THEN z.share_text END), '0') AS perc_PU60,
       coalesce(max(CASE WHEN z.PULocationID = 61 THEN z.share_text END), '0') AS perc_PU61,
       coalesce(max(CASE WHEN z.PULocationID = 62 THEN z.share_text END), '0') AS perc_PU62,
       coalesce(max(CASE WHEN z.PULocationID = 63 THEN z.share_text END), '0') AS perc_PU63,
       coalesce(max(CASE WHEN z.PULocationID = 64 THEN z.share_text END), '0') AS perc_PU64,
       coalesce(max(CASE WHEN z.PULocationID = 65 THEN z.share_text END), '0') AS perc_PU65,
       coalesce(max(CASE WHEN z.PULocationID = 66 THEN z.share_text END), '0') AS perc_PU66,
       coalesce(max(CASE WHEN z.PULocationID = 67 THEN z.share_text END), '0') AS perc_PU67,
       coalesce(max(CASE WHEN z.PULocationID = 68 THEN z.share_text END), '0') AS perc_PU68,
       coalesce(max(CASE WHEN z.PULocationID = 69 THEN z.share_text END), '0') AS perc_PU69,
       coalesce(max(CASE WHEN z.PULocationID = 70 THEN z.share_text END), '0') AS perc_PU70,
       coalesce(max(CASE WHEN z.PULocationID = 71 THEN z.share_text END), '0') AS perc_PU71,
       coalesce(max(CASE WHEN z.PULocationID = 72 THEN z.share_text END), '0') AS perc_PU72,
       coalesce(max(CASE WHEN z.PULocationID = 73 THEN z.share_text END), '0') AS perc_PU73,
       coalesce(max(CASE WHEN z.PULocationID = 74 THEN z.share_text END), '0') AS perc_PU74,
       coalesce(max(CASE WHEN z.PULocationID = 75 THEN z.share_text END), '0') AS perc_PU75,
       coalesce(max(CASE WHEN z.PULocationID = 76 THEN z.share_text END), '0') AS perc_PU76,
       coalesce(max(CASE WHEN z.PULocationID = 77 THEN z.share_text END), '0') AS perc_PU77,
       coalesce(max(CASE WHEN z.PULocationID = 78 THEN z.share_text END), '0') AS perc_PU78,
       coalesce(max(CASE WHEN z.PULocationID = 79 THEN z.share_text END), '0') AS perc_PU79,
       coalesce(max(CASE WHEN z.PULocationID = 80 THEN z.share_text END), '0') AS perc_PU80,
       coalesce(max(CASE WHEN z.PULocationID = 81 THEN z.share_text END), '0') AS perc_PU81,
       coalesce(max(CASE WHEN z.PULocationID = 82 THEN z.share_text END), '0') AS perc_PU82,
       coalesce(max(CASE WHEN z.PULocationID = 83 THEN z.share_text END), '0') AS perc_PU83,
       coalesce(max(CASE WHEN z.PULocationID = 84 THEN z.share_text END), '0') AS perc_PU84,
       coalesce(max(CASE WHEN z.PULocationID = 85 THEN z.share_text END), '0') AS perc_PU85,
       coalesce(max(CASE WHEN z.PULocationID = 86 THEN z.share_text END), '0') AS perc_PU86,
       coalesce(max(CASE WHEN z.PULocationID = 87 THEN z.share_text END), '0') AS perc_PU87,
       coalesce(max(CASE WHEN z.PULocationID = 88 THEN z.share_text END), '0') AS perc_PU88,
       coalesce(max(CASE WHEN z.PULocationID = 89 THEN z.share_text END), '0') AS perc_PU89,
       coalesce(max(CASE WHEN z.PULocationID = 90 THEN z.share_text END), '0') AS perc_PU90,
       coalesce(max(CASE WHEN z.PULocationID = 91 THEN z.share_text END), '0') AS perc_PU91,
       coalesce(max(CASE WHEN z.PULocationID = 92 THEN z.share_text END), '0') AS perc_PU92,
       coalesce(max(CASE WHEN z.PULocationID = 93 THEN z.share_text END), '0') AS perc_PU93,
       coalesce(max(CASE WHEN z.PULocationID = 94 THEN z.share_text END), '0') AS perc_PU94,
       coalesce(max(CASE WHEN z.PULocationID = 95 THEN z.share_text END), '0') AS perc_PU95,
       coalesce(max(CASE WHEN z.PULocationID = 96 THEN z.share_text END), '0') AS perc_PU96,
       coalesce(max(CASE WHEN z.PULocationID = 97 THEN z.share_text END), '0') AS perc_PU97,
       coalesce(max(CASE WHEN z.PULocationID = 98 THEN z.share_text END), '0') AS perc_PU98,
       coalesce(max(CASE WHEN z.PULocationID = 99 THEN z.share_text END), '0') AS perc_PU99,
       coalesce(max(CASE WHEN z.PULocationID = 100 THEN z.share_text END), '0') AS perc_PU100,
       coalesce(max(CASE WHEN z.PULocationID = 101 THEN z.share_text END), '0') AS perc_PU101,
       coalesce(max(CASE WHEN z.PULocationID = 102 THEN z.share_text END), '0') AS perc_PU102,
       coalesce(max(CASE WHEN z.PULocationID = 103 THEN z.share_text END), '0') AS perc_PU103,
       coalesce(max(CASE WHEN z.PULocationID = 104 THEN z.share_text END), '0') AS perc_PU104,
       coalesce(max(CASE WHEN z.PULocationID = 105 THEN z.share_text END), '0') AS perc_PU105,
       coalesce(max(CASE WHEN z.PULocationID = 106 THEN z.share_text END), '0') AS perc_PU106,
       coalesce(max(CASE WHEN z.PULocationID = 107 THEN z.share_text END), '0') AS perc_PU107,
       coalesce(max(CASE WHEN z.PULocationID = 108 THEN z.share_text END), '0') AS perc_PU108,
       coalesce(max(CASE WHEN z.PULocationID = 109 THEN z.share_text END), '0') AS perc_PU109,
       coalesce(max(CASE WHEN z.PULocationID = 110 THEN z.share_text END), '0') AS perc_PU110,
       coalesce(max(CASE WHEN z.PULocationID = 111 THEN z.share_text END), '0') AS perc_PU111,
       coalesce(max(CASE WHEN z.PULocationID = 112 THEN z.share_text END), '0') AS perc_PU112,
       coalesce(max(CASE WHEN z.PULocationID = 113 THEN z.share_text END), '0') AS perc_PU113,
       coalesce(max(CASE WHEN z.PULocationID = 114 THEN z.share_text END), '0') AS perc_PU114,
       coalesce(max(CASE WHEN z.PULocationID = 115 THEN z.share_text END), '0') AS perc_PU115,
       coalesce(max(CASE WHEN z.PULocationID = 116 THEN z.share_text END), '0') AS perc_PU116,
       coalesce(max(CASE WHEN z.PULocationID = 117 THEN z.share_text END), '0') AS perc_PU117,
       coalesce(max(CASE WHEN z.PULocationID = 118 THEN z.share_text END), '0') AS perc_PU118,
       coalesce(max(CASE WHEN z.PULocationID = 119 THEN z.share_text END), '0') AS perc_PU119,
       coalesce(max(CASE WHEN z.PULocationID = 120 THEN z.share_text END), '0') AS perc_PU120,
       coalesce(max(CASE WHEN z.PULocationID = 121 THEN z.share_text END), '0') AS perc_PU121,
       coalesce(max(CASE WHEN z.PULocationID = 122 THEN z.share_text END), '0') AS perc_PU122,
       coalesce(max(CASE WHEN z.PULocationID = 123 THEN z.share_text END), '0') AS perc_PU123,
       coalesce(max(CASE WHEN z.PULocationID = 124 THEN z.share_text END), '0') AS perc_PU124,
       coalesce(max(CASE WHEN z.PULocationID = 125 THEN z.share_text END), '0') AS perc_PU125,
       coalesce(max(CASE WHEN z.PULocationID = 126 THEN z.share_text END), '0') AS perc_PU126,
       coalesce(max(CASE WHEN z.PULocationID = 127 THEN z.share_text END), '0') AS perc_PU127,
       coalesce(max(CASE WHEN z.PULocationID = 128 THEN z.share_text END), '0') AS perc_PU128,
       coalesce(max(CASE WHEN z.PULocationID = 129 THEN z.share_text END), '0') AS perc_PU129,
       coalesce(max(CASE WHEN z.PULocationID = 130 THEN z.share_text END), '0') AS perc_PU130,
       coalesce(max(CASE WHEN z.PULocationID = 131 THEN z.share_text END), '0') AS perc_PU131,
       coalesce(max(CASE WHEN z.PULocationID = 132 THEN z.share_text END), '0') AS perc_PU132,
       coalesce(max(CASE WHEN z.PULocationID = 133 THEN z.share_text END), '0') AS perc_PU133,
       coalesce(max(CASE WHEN z.PULocationID = 134 THEN z.share_text END), '0') AS perc_PU134,
       coalesce(max(CASE WHEN z.PULocationID = 135 THEN z.share_text END), '0') AS perc_PU135,
       coalesce(max(CASE WHEN z.PULocationID = 136 THEN z.share_text END), '0') AS perc_PU136,
       coalesce(max(CASE WHEN z.PULocationID = 137 THEN z.share_text END), '0') AS perc_PU137,
       coalesce(max(CASE WHEN z.PULocationID = 138 THEN z.share_text END), '0') AS perc_PU138,
       coalesce(max(CASE WHEN z.PULocationID = 139 THEN z.share_text END), '0') AS perc_PU139,
       coalesce(max(CASE WHEN z.PULocationID = 140 THEN z.share_text END), '0') AS perc_PU140,
       coalesce(max(CASE WHEN z.PULocationID = 141 THEN z.share_text END), '0') AS perc_PU141,
       coalesce(max(CASE WHEN z.PULocationID = 142 THEN z.share_text END), '0') AS perc_PU142,
       coalesce(max(CASE WHEN z.PULocationID = 143 THEN z.share_text END), '0') AS perc_PU143,
       coalesce(max(CASE WHEN z.PULocationID = 144 THEN z.share_text END), '0') AS perc_PU144,
       coalesce(max(CASE WHEN z.PULocationID = 145 THEN z.share_text END), '0') AS perc_PU145,
       coalesce(max(CASE WHEN z.PULocationID = 146 THEN z.share_text END), '0') AS perc_PU146,
       coalesce(max(CASE WHEN z.PULocationID = 147 THEN z.share_text END), '0') AS perc_PU147,
       coalesce(max(CASE WHEN z.PULocationID = 148 THEN z.share_text END), '0') AS perc_PU148,
       coalesce(max(CASE WHEN z.PULocationID = 149 THEN z.share_text END), '0') AS perc_PU149,
       coalesce(max(CASE WHEN z.PULocationID = 150 THEN z.share_text END), '0') AS perc_PU150,
       coalesce(max(CASE WHEN z.PULocationID = 151 THEN z.share_text END), '0') AS perc_PU151,
       coalesce(max(CASE WHEN z.PULocationID = 152 THEN z.share_text END), '0') AS perc_PU152,
       coalesce(max(CASE WHEN z.PULocationID = 153 THEN z.share_text END), '0') AS perc_PU153,
       coalesce(max(CASE WHEN z.PULocationID = 154 THEN z.share_text END), '0') AS perc_PU154,
       coalesce(max(CASE WHEN z.PULocationID = 155 THEN z.share_text END), '0') AS perc_PU155,
       coalesce(max(CASE WHEN z.PULocationID = 156 THEN z.share_text END), '0') AS perc_PU156,
       coalesce(max(CASE WHEN z.PULocationID = 157 THEN z.share_text END), '0') AS perc_PU157,
       coalesce(max(CASE WHEN z.PULocationID = 158 THEN z.share_text END), '0') AS perc_PU158,
       coalesce(max(CASE WHEN z.PULocationID = 159 THEN z.share_text END), '0') AS perc_PU159,
       coalesce(max(CASE WHEN z.PULocationID = 160 THEN z.share_text END), '0') AS perc_PU160,
       coalesce(max(CASE WHEN z.PULocationID = 161 THEN z.share_text END), '0') AS perc_PU161,
       coalesce(max(CASE WHEN z.PULocationID = 162 THEN z.share_text END), '0') AS perc_PU162,
       coalesce(max(CASE WHEN z.PULocationID = 163 THEN z.share_text END), '0') AS perc_PU163,
       coalesce(max(CASE WHEN z.PULocationID = 164 THEN z.share_text END), '0') AS perc_PU164,
       coalesce(max(CASE WHEN z.PULocationID = 165 THEN z.share_text END), '0') AS perc_PU165,
       coalesce(max(CASE WHEN z.PULocationID = 166 THEN z.share_text END), '0') AS perc_PU166,
       coalesce(max(CASE WHEN z.PULocationID = 167 THEN z.share_text END), '0') AS perc_PU167,
       coalesce(max(CASE WHEN z.PULocationID = 168 THEN z.share_text END), '0') AS perc_PU168,
       coalesce(max(CASE WHEN z.PULocationID = 169 THEN z.share_text END), '0') AS perc_PU169,
       coalesce(max(CASE WHEN z.PULocationID = 170 THEN z.share_text END), '0') AS perc_PU170,
       coalesce(max(CASE WHEN z.PULocationID = 171 THEN z.share_text END), '0') AS perc_PU171,
       coalesce(max(CASE WHEN z.PULocationID = 172 THEN z.share_text END), '0') AS perc_PU172,
       coalesce(max(CASE WHEN z.PULocationID = 173 THEN z.share_text END), '0') AS perc_PU173,
       coalesce(max(CASE WHEN z.PULocationID = 174 THEN z.share_text END), '0') AS perc_PU174,
       coalesce(max(CASE WHEN z.PULocationID = 175 THEN z.share_text END), '0') AS perc_PU175,
       coalesce(max(CASE WHEN z.PULocationID = 176 THEN z.share_text END), '0') AS perc_PU176,
       coalesce(max(CASE WHEN z.PULocationID = 177 THEN z.share_text END), '0') AS perc_PU177,
       coalesce(max(CASE WHEN z.PULocationID = 178 THEN z.share_text END), '0') AS perc_PU178,
       coalesce(max(CASE WHEN z.PULocationID = 179 THEN z.share_text END), '0') AS perc_PU179,
       coalesce(max(CASE WHEN z.PULocationID = 180 THEN z.share_text END), '0') AS perc_PU180,
       coalesce(max(CASE WHEN z.PULocationID = 181 THEN z.share_text END), '0') AS perc_PU181,
       coalesce(max(CASE WHEN z.PULocationID = 182 THEN z.share_text END), '0') AS perc_PU182,
       coalesce(max(CASE WHEN z.PULocationID = 183 THEN z.share_text END), '0') AS perc_PU183,
       coalesce(max(CASE WHEN z.PULocationID = 184 THEN z.share_text END), '0') AS perc_PU184,
       coalesce(max(CASE WHEN z.PULocationID = 185 THEN z.share_text END), '0') AS perc_PU185,
       coalesce(max(CASE WHEN z.PULocationID = 186 THEN z.share_text END), '0') AS perc_PU186,
       coalesce(max(CASE WHEN z.PULocationID = 187 THEN z.share_text END), '0') AS perc_PU187,
       coalesce(max(CASE WHEN z.PULocationID = 188 THEN z.share_text END), '0') AS perc_PU188,
       coalesce(max(CASE WHEN z.PULocationID = 189 THEN z.share_text END), '0') AS perc_PU189,
       coalesce(max(CASE WHEN z.PULocationID = 190 THEN z.share_text END), '0') AS perc_PU190,
       coalesce(max(CASE WHEN z.PULocationID = 191 THEN z.share_text END), '0') AS perc_PU191,
       coalesce(max(CASE WHEN z.PULocationID = 192 THEN z.share_text END), '0') AS perc_PU192,
       coalesce(max(CASE WHEN z.PULocationID = 193 THEN z.share_text END), '0') AS perc_PU193,
       coalesce(max(CASE WHEN z.PULocationID = 194 THEN z.share_text END), '0') AS perc_PU194,
       coalesce(max(CASE WHEN z.PULocationID = 195 THEN z.share_text END), '0') AS perc_PU195,
       coalesce(max(CASE WHEN z.PULocationID = 196 THEN z.share_text END), '0') AS perc_PU196,
       coalesce(max(CASE WHEN z.PULocationID = 197 THEN z.share_text END), '0') AS perc_PU197,
       coalesce(max(CASE WHEN z.PULocationID = 198 THEN z.share_text END), '0') AS perc_PU198,
       coalesce(max(CASE WHEN z.PULocationID = 199 THEN z.share_text END), '0') AS perc_PU199,
       coalesce(max(CASE WHEN z.PULocationID = 200 THEN z.share_text END), '0') AS perc_PU200,
       coalesce(max(CASE WHEN z.PULocationID = 201 THEN z.share_text END), '0') AS perc_PU201,
       coalesce(max(CASE WHEN z.PULocationID = 202 THEN z.share_text END), '0') AS perc_PU202,
       coalesce(max(CASE WHEN z.PULocationID = 203 THEN z.share_text END), '0') AS perc_PU203,
       coalesce(max(CASE WHEN z.PULocationID = 204 THEN z.share_text END), '0') AS perc_PU204,
       coalesce(max(CASE WHEN z.PULocationID = 205 THEN z.share_text END), '0') AS perc_PU205,
       coalesce(max(CASE WHEN z.PULocationID = 206 THEN z.share_text END), '0') AS perc_PU206,
       coalesce(max(CASE WHEN z.PULocationID = 207 THEN z.share_text END), '0') AS perc_PU207,
       coalesce(max(CASE WHEN z.PULocationID = 208 THEN z.share_text END), '0') AS perc_PU208,
       coalesce(max(CASE WHEN z.PULocationID = 209 THEN z.share_text END), '0') AS perc_PU209,
       coalesce(max(CASE WHEN z.PULocationID = 210 THEN z.share_text END), '0') AS perc_PU210,
       coalesce(max(CASE WHEN z.PULocationID = 211 THEN z.share_text END), '0') AS perc_PU211,
       coalesce(max(CASE WHEN z.PULocationID = 212 THEN z.share_text END), '0') AS perc_PU212,
       coalesce(max(CASE WHEN z.PULocationID = 213 THEN z.share_text END), '0') AS perc_PU213,
       coalesce(max(CASE WHEN z.PULocationID = 214 THEN z.share_text END), '0') AS perc_PU214,
       coalesce(max(CASE WHEN z.PULocationID = 215 THEN z.share_text END), '0') AS perc_PU215,
       coalesce(max(CASE WHEN z.PULocationID = 216 THEN z.share_text END), '0') AS perc_PU216,
       coalesce(max(CASE WHEN z.PULocationID = 217 THEN z.share_text END), '0') AS perc_PU217,
       coalesce(max(CASE WHEN z.PULocationID = 218 THEN z.share_text END), '0') AS perc_PU218,
       coalesce(max(CASE WHEN z.PULocationID = 219 THEN z.share_text END), '0') AS perc_PU219,
       coalesce(max(CASE WHEN z.PULocationID = 220 THEN z.share_text END), '0') AS perc_PU220,
       coalesce(max(CASE WHEN z.PULocationID = 221 THEN z.share_text END), '0') AS perc_PU221,
       coalesce(max(CASE WHEN z.PULocationID = 222 THEN z.share_text END), '0') AS perc_PU222,
       coalesce(max(CASE WHEN z.PULocationID = 223 THEN z.share_text END), '0') AS perc_PU223,
       coalesce(max(CASE WHEN z.PULocationID = 224 THEN z.share_text END), '0') AS perc_PU224,
       coalesce(max(CASE WHEN z.PULocationID = 225 THEN z.share_text END), '0') AS perc_PU225,
       coalesce(max(CASE WHEN z.PULocationID = 226 THEN z.share_text END), '0') AS perc_PU226,
       coalesce(max(CASE WHEN z.PULocationID = 227 THEN z.share_text END), '0') AS perc_PU227,
       coalesce(max(CASE WHEN z.PULocationID = 228 THEN z.share_text END), '0') AS perc_PU228,
       coalesce(max(CASE WHEN z.PULocationID = 229 THEN z.share_text END), '0') AS perc_PU229,
       coalesce(max(CASE WHEN z.PULocationID = 230 THEN z.share_text END), '0') AS perc_PU230,
       coalesce(max(CASE WHEN z.PULocationID = 231 THEN z.share_text END), '0') AS perc_PU231,
       coalesce(max(CASE WHEN z.PULocationID = 232 THEN z.share_text END), '0') AS perc_PU232,
       coalesce(max(CASE WHEN z.PULocationID = 233 THEN z.share_text END), '0') AS perc_PU233,
       coalesce(max(CASE WHEN z.PULocationID = 234 THEN z.share_text END), '0') AS perc_PU234,
       coalesce(max(CASE WHEN z.PULocationID = 235 THEN z.share_text END), '0') AS perc_PU235,
       coalesce(max(CASE WHEN z.PULocationID = 236 THEN z.share_text END), '0') AS perc_PU236,
       coalesce(max(CASE WHEN z.PULocationID = 237 THEN z.share_text END), '0') AS perc_PU237,
       coalesce(max(CASE WHEN z.PULocationID = 238 THEN z.share_text END), '0') AS perc_PU238,
       coalesce(max(CASE WHEN z.PULocationID = 239 THEN z.share_text END), '0') AS perc_PU239,
       coalesce(max(CASE WHEN z.PULocationID = 240 THEN z.share_text END), '0') AS perc_PU240,
       coalesce(max(CASE WHEN z.PULocationID = 241 THEN z.share_text END), '0') AS perc_PU241,
       coalesce(max(CASE WHEN z.PULocationID = 242 THEN z.share_text END), '0') AS perc_PU242,
       coalesce(max(CASE WHEN z.PULocationID = 243 THEN z.share_text END), '0') AS perc_PU243,
       coalesce(max(CASE WHEN z.PULocationID = 244 THEN z.share_text END), '0') AS perc_PU244,
       coalesce(max(CASE WHEN z.PULocationID = 245 THEN z.share_text END), '0') AS perc_PU245,
       coalesce(max(CASE WHEN z.PULocationID = 246 THEN z.share_text END), '0') AS perc_PU246,
       coalesce(max(CASE WHEN z.PULocationID = 247 THEN z.share_text END), '0') AS perc_PU247,
       coalesce(max(CASE WHEN z.PULocationID = 248 THEN z.share_text END), '0') AS perc_PU248,
       coalesce(max(CASE WHEN z.PULocationID = 249 THEN z.share_text END), '0') AS perc_PU249,
       coalesce(max(CASE WHEN z.PULocationID = 250 THEN z.share_text END), '0') AS perc_PU250,
       coalesce(max(CASE WHEN z.PULocationID = 251 THEN z.share_text END), '0') AS perc_PU251,
       coalesce(max(CASE WHEN z.PULocationID = 252 THEN z.share_text END), '0') AS perc_PU252,
       coalesce(max(CASE WHEN z.PULocationID = 253 THEN z.share_text END), '0') AS perc_PU253,
       coalesce(max(CASE WHEN z.PULocationID = 254 THEN z.share_text END), '0') AS perc_PU254,
       coalesce(max(CASE WHEN z.PULocationID = 255 THEN z.share_text END), '0') AS perc_PU255,
       coalesce(max(CASE WHEN z.PULocationID = 256 THEN z.share_text END), '0') AS perc_PU256,
       coalesce(max(CASE WHEN z.PULocationID = 257 THEN z.share_text END), '0') AS perc_PU257,
       coalesce(max(CASE WHEN z.PULocationID = 258 THEN z.share_text END), '0') AS perc_PU258,
       coalesce(max(CASE WHEN z.PULocationID = 259 THEN z.share_text END), '0') AS perc_PU259,
       coalesce(max(CASE WHEN z.PULocationID = 260 THEN z.share_text END), '0') AS perc_PU260,
       coalesce(max(CASE WHEN z.PULocationID = 261 THEN z.share_text END), '0') AS perc_PU261,
       coalesce(max(CASE WHEN z.PULocationID = 262 THEN z.share_text END), '0') AS perc_PU262,
       coalesce(max(CASE WHEN z.PULocationID = 263 THEN z.share_text END), '0') AS perc_PU263,
       coalesce(max(CASE WHEN z.PULocationID = 264 THEN z.share_text END), '0') AS perc_PU264,
       coalesce(max(CASE WHEN z.PULocationID = 265 THEN z.share_text END), '0') AS perc_PU265
FROM stats s JOIN pay p USING (hour) JOIN z ON z.hour = s.hour
GROUP BY s.hour
