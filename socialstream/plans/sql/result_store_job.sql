SELECT delivery_id, channel, substr(body, 1, instr(body, ',') - 1) AS "Start",
       substr(body, instr(body, ',') + 2) AS "Values"
FROM result_msgs
WHERE channel IN ('query1_24h', 'query1_7d', 'query2_1h', 'query2_1d', 'query2_1w', 'query3_1h', 'query3_1d', 'query3_1w') AND instr(body, ',') > 0 AND instr(body, ',') < length(body)
