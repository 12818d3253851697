"""Reference SQL (DuckDB dialect) for nearest-neighbour retrieval."""

RETRIEVE_CONTEXT_SQL = """
with v as (
    select vec_id, cast(embedding as double[]) as e,
           sqrt(list_dot_product(cast(embedding as double[]), cast(embedding as double[]))) as n
    from embeddings where embedding is not null
),
q as (select * from v where vec_id < 5 and n > 0),
c as (select * from v where vec_id >= 5 and n > 0),
scored as (
    select q.vec_id as question_id, c.vec_id, list_dot_product(q.e, c.e) / (q.n * c.n) as score
    from q join c on len(q.e) = len(c.e)
)
select question_id, cast(rank as integer) as rank, vec_id, score from (
    select *, row_number() over (partition by question_id order by score desc, vec_id asc) as rank
    from scored
) where rank <= 3
"""
