"""Independent DuckDB reference queries for the expected output of the graph jobs, kept as simple as possible."""


def _graph_ctes_sql(without_follows: str = "false") -> str:
    return f"""WITH users AS (SELECT node_id AS id, user_name AS name FROM social_nodes WHERE node_label = 'User'),
photos AS (SELECT node_id AS id, filename AS name FROM social_nodes WHERE node_label = 'Photo'),
follow_edges AS (
    SELECT * FROM social_edges
    WHERE edge_type = 'FOLLOWS' AND src IN (SELECT id FROM users) AND dst IN (SELECT id FROM users)
      AND NOT ({without_follows})
),
follows AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst),
links AS (SELECT src, dst FROM follows UNION SELECT dst, src FROM follows),
ties AS (SELECT * FROM social_edges WHERE src IN (SELECT id FROM users) AND dst IN (SELECT id FROM photos)),
posts AS (SELECT * FROM ties WHERE edge_type = 'POSTED'),
likes AS (SELECT * FROM social_edges WHERE edge_type = 'LIKED' AND src IN (SELECT node_id FROM social_nodes)),
example AS (SELECT id FROM users WHERE name = 'ilvash.trenomi')"""


def _exclude_followed_sql(pairs_sql: str) -> str:
    return f"FROM ({pairs_sql}) ANTI JOIN follows ON src = user_id AND dst = candidate_id WHERE user_id <> candidate_id"


def _top_ten_sql(pairs_sql: str, score_column: str) -> str:
    return f"""
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY {score_column} DESC, candidate_id))::INT AS rank_no,
       candidate_id, {score_column}
{_exclude_followed_sql(pairs_sql)} QUALIFY rank_no <= 10
"""


_GRAPH_CTES = _graph_ctes_sql()
_SHARED_FOLLOWEE_COUNTS = """SELECT a.src AS user_id, b.src AS candidate_id, count(*) AS shared_followees
FROM follows a JOIN follows b USING (dst) WHERE a.src <> b.src GROUP BY ALL"""
_SUPPORTER_COUNTS = f"""SELECT user_id, dst AS candidate_id, count(*) AS supporters
FROM ({_SHARED_FOLLOWEE_COUNTS}) peers JOIN follows ON src = peers.candidate_id GROUP BY ALL"""
_TWO_HOP_COUNTS = """SELECT a.src AS user_id, b.dst AS candidate_id, count(*) AS connections
FROM follows a JOIN follows b ON b.src = a.dst GROUP BY ALL"""
_EXAMPLE_CO_FOLLOWERS = _exclude_followed_sql(
    """SELECT DISTINCT a.src AS user_id, b.src AS candidate_id
    FROM follow_edges a JOIN follow_edges b USING (dst) WHERE a.src IN (FROM example)"""
)
_IS_EDITED = """edge_type = 'COMMENTED' AND src IN (FROM example)
    AND dst IN (SELECT id FROM photos WHERE name = 'amber_tide.jpg')"""
_IS_UNFOLLOWED = "edge_type = 'FOLLOWS' AND src IN (SELECT id FROM users WHERE name = 'dorveth.quilasa')"

CO_FOLLOWERS = _GRAPH_CTES + _top_ten_sql(_SHARED_FOLLOWEE_COUNTS, "shared_followees")
RECOMMENDED_FOLLOWS = _GRAPH_CTES + _top_ten_sql(_SUPPORTER_COUNTS, "supporters")
CO_FOLLOWERS_OF_USER = f"{_GRAPH_CTES} {_EXAMPLE_CO_FOLLOWERS}"

RECOMMENDED_FOR_USER = f"""{_GRAPH_CTES}
SELECT user_id, candidate_id, (SELECT name FROM users WHERE id = candidate_id) AS candidate_name, supporters
{_exclude_followed_sql(_SUPPORTER_COUNTS)} AND user_id IN (FROM example)
"""

FRIENDS_OF_FRIENDS = f"""{_GRAPH_CTES}
SELECT *, EXISTS (FROM follows WHERE src = candidate_id AND dst = user_id) AS follows_back {_exclude_followed_sql(_TWO_HOP_COUNTS)}
"""

SIMILAR_USERS = f"""{_GRAPH_CTES},
sizes AS (SELECT src, count(*) AS size FROM follows GROUP BY src HAVING size >= 3)
SELECT user_id AS user_a, candidate_id AS user_b, shared_followees,
       shared_followees / (a.size + b.size - shared_followees) AS similarity
FROM ({_SHARED_FOLLOWEE_COUNTS}) JOIN sizes a ON a.src = user_id JOIN sizes b ON b.src = candidate_id
WHERE user_a < user_b AND similarity >= 0.5
"""

FOLLOWED_PHOTOS = f"""{_GRAPH_CTES}
SELECT f.src AS user_id, f.dst AS poster_id, id AS photo_id, name AS filename
FROM follow_edges f JOIN posts p ON p.src = f.dst JOIN photos ON id = p.dst
"""

LIKES_RECEIVED = f"""{_GRAPH_CTES}
SELECT id AS user_id, name AS user_name, count(DISTINCT p.dst) AS photos, count(l.src) AS likes,
       count(DISTINCT l.src) AS likers
FROM users LEFT JOIN posts p ON p.src = id LEFT JOIN likes l ON l.dst = p.dst GROUP BY ALL
"""

LIKES_PER_USER = f"SELECT user_id, likes FROM ({LIKES_RECEIVED})"

RANKED_FEED = f"""{_GRAPH_CTES},
engagement AS (
    SELECT dst AS photo_id, count(DISTINCT src) FILTER (edge_type = 'LIKED') AS likers,
           count(DISTINCT src) FILTER (edge_type = 'COMMENTED') AS commenters
    FROM ties GROUP BY dst
),
candidates AS (
    SELECT f.src AS user_id, p.dst AS photo_id FROM follows f JOIN posts p ON p.src = f.dst
    EXCEPT SELECT src, dst FROM ties WHERE edge_type IN ('POSTED', 'LIKED')
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY likers DESC, commenters DESC, photo_id))::INT AS rank_no,
       photo_id, likers, commenters
FROM candidates JOIN engagement USING (photo_id) QUALIFY rank_no <= 20
"""

TRENDING_PHOTOS = """
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY likers DESC, filename))::INT AS rank_no,
       filename, likers
FROM (
    SELECT requested_at::DATE - range::INT AS window_start, target_name AS filename, count(DISTINCT user_name) AS likers
    FROM social_requests, range(7)
    WHERE request_kind = 'add_edge' AND edge_type = 'LIKED'
      AND requested_at IS NOT NULL AND user_name IS NOT NULL AND target_name IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank_no <= 10
"""

NETWORK_STATS = f"""{_GRAPH_CTES},
closed AS (
    SELECT a.src AS id, count(*) AS triangles
    FROM links a JOIN links b ON b.src = a.src AND a.dst < b.dst JOIN links c ON c.src = a.dst AND c.dst = b.dst
    GROUP BY a.src
)
SELECT id AS user_id, (SELECT count(*) FROM follows WHERE dst = id) AS followers,
       (SELECT count(*) FROM follows WHERE src = id) AS followees,
       (SELECT count(*) FROM follows a JOIN follows b ON a.src = b.dst AND a.dst = b.src WHERE a.src = id) AS mutuals,
       coalesce(c.triangles, 0) AS triangles,
       2 * coalesce(c.triangles, 0) / (SELECT nullif(count(*) * (count(*) - 1), 0) FROM links WHERE src = id)
           AS clustering
FROM users LEFT JOIN closed c USING (id)
"""

GRAPH_FINDINGS = f"""{_GRAPH_CTES},
named AS (SELECT *, 'User' AS kind FROM users UNION ALL SELECT *, 'Photo' FROM photos),
ended AS (
    SELECT e.*, a.node_label AS src_label, b.node_label AS dst_label
    FROM social_edges e JOIN social_nodes a ON a.node_id = src JOIN social_nodes b ON b.node_id = dst
)
SELECT 'unknown_label' AS rule_name, node_id AS element_id FROM social_nodes WHERE node_id NOT IN (SELECT id FROM named)
UNION ALL SELECT 'no_name', id FROM named WHERE name IS NULL
UNION ALL SELECT DISTINCT 'shared_name', a.id FROM named a JOIN named b USING (kind, name) WHERE a.id <> b.id
UNION ALL SELECT 'poster_count', id FROM photos WHERE (SELECT count(DISTINCT src) FROM posts WHERE dst = id) <> 1
UNION ALL SELECT 'dangling', edge_id FROM social_edges ANTI JOIN ended USING (edge_id)
UNION ALL SELECT 'wrong_ends', edge_id FROM ended WHERE concat_ws(' ', src_label, edge_type, dst_label)
    NOT IN ('User FOLLOWS User', 'User POSTED Photo', 'User LIKED Photo', 'User COMMENTED Photo')
UNION ALL SELECT 'self_loop', edge_id FROM social_edges WHERE src = dst
UNION ALL SELECT 'parallel', edge_id FROM social_edges
    QUALIFY edge_id > min(edge_id) OVER (PARTITION BY src, dst, edge_type)
"""

EDITED_COMMENTS = f"""{_GRAPH_CTES}
SELECT edge_id, src, dst, e.comment_text AS old_text, r.comment_text AS new_text, request_id
FROM social_edges e JOIN users u ON u.id = src JOIN photos p ON p.id = dst
JOIN social_requests r ON r.user_name = u.name AND r.target_name = p.name
WHERE e.edge_type = 'COMMENTED' AND request_kind = 'edit_comment'
QUALIFY row_number() OVER (PARTITION BY edge_id ORDER BY batch_no DESC, request_id DESC) = 1
"""

EDGES_AFTER_UNFOLLOW_REQUESTS = f"""{_GRAPH_CTES}
FROM social_edges WHERE edge_type <> 'FOLLOWS' OR src NOT IN (
    SELECT id FROM users JOIN social_requests ON user_name = name WHERE request_kind = 'unfollow_all'
)
"""

EDGES_AFTER_COMMENT_EDIT = f"""{_GRAPH_CTES}
SELECT * REPLACE (if({_IS_EDITED}, 'Very Good', comment_text) AS comment_text) FROM social_edges
"""

EDGES_AFTER_UNFOLLOWING = (
    f"{_GRAPH_CTES} FROM social_edges WHERE NOT ({_IS_UNFOLLOWED})"
)

SCRIPT_ANSWERS = f"""{_graph_ctes_sql(without_follows=_IS_UNFOLLOWED)}
SELECT 1 AS command, NULL::VARCHAR AS item, count(*) AS n FROM social_edges WHERE {_IS_EDITED}
UNION ALL SELECT 2, NULL, count(*) FROM social_edges WHERE {_IS_UNFOLLOWED}
UNION ALL SELECT 3, name, count(*) FROM follow_edges f JOIN posts p ON p.src = f.dst JOIN photos ON id = p.dst
    WHERE f.src IN (FROM example) GROUP BY name
UNION ALL SELECT 4, NULL, count(*) FROM users JOIN posts ON src = id JOIN likes USING (dst)
    WHERE name = 'zuveth.orlamir'
UNION ALL SELECT DISTINCT 5, name, 1 FROM ({_EXAMPLE_CO_FOLLOWERS}) JOIN users ON id = candidate_id
"""

NODES_AFTER_ADDITIONS = """
FROM social_nodes
UNION ALL
SELECT coalesce(greatest((SELECT max(node_id) FROM social_nodes),
                         (SELECT max(greatest(src, dst)) FROM social_edges)), 0)
           + row_number() OVER (ORDER BY batch_no, request_id),
       if(request_kind = 'add_user', 'User', 'Photo'), if(request_kind = 'add_user', user_name, NULL),
       if(request_kind = 'add_photo', target_name, NULL)
FROM social_requests WHERE request_kind IN ('add_user', 'add_photo')
"""

EDGES_AFTER_ADDITIONS = f"""{_GRAPH_CTES},
targets AS (
    SELECT *, 'FOLLOWS' AS edge_type FROM users UNION ALL SELECT *, unnest(['POSTED', 'LIKED', 'COMMENTED']) FROM photos
)
FROM social_edges
UNION ALL
SELECT (SELECT coalesce(max(edge_id), 0) FROM social_edges)
           + row_number() OVER (ORDER BY batch_no, request_id, u.id, t.id),
       u.id, t.id, r.edge_type, if(r.edge_type = 'COMMENTED', comment_text, NULL)
FROM social_requests r JOIN users u ON u.name = user_name
JOIN targets t ON t.name = target_name AND t.edge_type = r.edge_type
WHERE request_kind = 'add_edge'
"""

DEDUPLICATED_EDGES = """
WITH named AS (
    SELECT node_id, node_label, CASE node_label WHEN 'User' THEN user_name WHEN 'Photo' THEN filename END AS name
    FROM social_nodes
),
survivors AS (SELECT node_id, min(node_id) OVER (PARTITION BY node_label, name) AS id FROM named WHERE name IS NOT NULL)
SELECT min(edge_id) AS edge_id, coalesce(s.id, src) AS src, coalesce(d.id, dst) AS dst, edge_type, comment_text,
       count(*) AS copies
FROM social_edges LEFT JOIN survivors s ON s.node_id = src LEFT JOIN survivors d ON d.node_id = dst
GROUP BY 2, 3, 4, 5
"""

NEIGHBOURHOOD = """
WITH RECURSIVE links AS (
    SELECT src AS here, dst AS there FROM social_edges UNION SELECT dst, src FROM social_edges
), walks(node_id, hops) AS (
    SELECT node_id, 0 FROM social_nodes WHERE node_label = 'User' AND user_name = 'ilvash.trenomi'
    UNION
    SELECT there, hops + 1 FROM walks JOIN links ON here = node_id
    WHERE hops < 2 AND there IN (SELECT node_id FROM social_nodes)
), near AS (
    SELECT node_id, min(hops) AS hops FROM walks GROUP BY node_id
)
SELECT 'node' AS element_kind, node_id AS element_id, hops, node_label, user_name, filename
FROM near JOIN social_nodes USING (node_id)
UNION ALL BY NAME
SELECT 'edge' AS element_kind, edge_id AS element_id, src, dst, edge_type, comment_text FROM social_edges
WHERE src IN (SELECT node_id FROM near) AND dst IN (SELECT node_id FROM near)
"""
