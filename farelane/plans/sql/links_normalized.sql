select * exclude (wkt, pieces, points, problem) from (${links_decoded}) where problem is null
