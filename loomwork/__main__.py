"""Command line: run a query over a folder of Parquet tables, or all rankings from export files.

    python -m loomwork list
    python -m loomwork run top_customers_per_period --tables /data/tables [--out /data/out] [--master local[8]]

    python -m loomwork rank --out /data/out --retail 2009-2010.csv 2010-2011.csv --customers 20
    python -m loomwork rank --out /data/out --papers papers.jsonl --query-id 1901.00001v1

Without ``--out`` the first rows are printed; with it the result is written as
Parquet to that folder.
"""

from __future__ import annotations

import argparse
import sys

from loomwork.operators.keywords import MOVIES_AND_SHORTS, SHORTS
from loomwork.plans import keywords, rankings, results, retail, similarity

QUERIES = {
    "union_retail_periods": retail.union_retail_periods,
    "known_customer_lines": retail.known_customer_lines,
    "line_revenue": retail.line_revenue,
    "revenue_by_customer": retail.revenue_by_customer,
    "customer_period_revenue": retail.customer_period_revenue,
    "revenue_by_product": retail.revenue_by_product,
    "quantity_by_product": retail.quantity_by_product,
    "best_products": retail.best_products,
    "best_product_by_revenue": retail.best_product_by_revenue_table,
    "best_product_by_quantity": retail.best_product_by_quantity_table,
    "top_customers": retail.top_customers_of_period,
    "top_customers_per_period": retail.top_customers_per_period_table,
    "top_products_per_period": retail.top_products_per_period,
    "top_customers_by_invoice_year": retail.top_customers_by_invoice_year,
    "approx_distinct_customers": retail.approx_distinct_customers,
    "customer_revenue_change": retail.customer_revenue_change,
    "product_cancellation_share": retail.product_cancellation_share,
    "match_returns_to_purchases": retail.match_returns_to_purchases,
    "product_association_rules": retail.product_association_rules,
    "customer_value_scores": retail.customer_value_scores,
    "customer_retention": retail.customer_retention,
    "recommend_products": retail.recommend_products,
    "deduplicate_papers": similarity.deduplicate_papers,
    "paper_topics": similarity.paper_topics,
    "coauthor_ranking": similarity.coauthor_ranking,
    "guess_missing_genres": keywords.guess_missing_genres,
    "filter_title_type": keywords.filter_title_type,
    "explode_genres": keywords.explode_genres,
    "title_words": keywords.title_words,
    "stopword_sets": keywords.stopword_sets,
    "title_language_vote": keywords.title_language_vote,
    "english_keywords": keywords.english_keywords,
    "french_keywords": keywords.french_keywords,
    "title_keywords": keywords.title_keywords,
    "keyword_counts": keywords.keyword_counts,
    "genre_keyword_counts": keywords.genre_keyword_counts,
    "top_title_keywords": keywords.top_title_keywords_table,
    "top_genre_keywords": keywords.top_genre_keywords_table,
    "approx_top_title_keywords": keywords.approx_top_title_keywords,
    "keyword_counts_by_decade": keywords.keyword_counts_by_decade,
    "paper_text": similarity.paper_text,
    "sample_query_paper": similarity.sample_query_paper,
    "paper_sentence_tokens": similarity.paper_sentence_tokens,
    "paper_vocabulary": similarity.paper_vocabulary,
    "sentence_term_counts": similarity.sentence_term_counts,
    "sentence_tfidf": similarity.sentence_tfidf,
    "paper_vectors": similarity.paper_vectors,
    "paper_vector_norms": similarity.paper_vector_norms,
    "exclude_same_vector": similarity.exclude_same_vector,
    "paper_similarity_to_query": similarity.paper_similarity_to_query,
    "top_similar_papers": similarity.top_similar_papers,
    "same_vector_groups": similarity.same_vector_groups,
    "similar_paper_pairs": similarity.similar_paper_pairs,
    "similar_papers_for_all": similarity.similar_papers_for_all,
    "approx_similar_papers_for_all": similarity.approx_similar_papers_for_all,
    "ranking_result_lines": results.ranking_result_lines,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m loomwork", description=__doc__.split("\n\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")
    run = commands.add_parser("run", help="run one query")
    run.add_argument("name", choices=sorted(QUERIES))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    run.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    rank = commands.add_parser("rank", help="rank keywords, customers, products and papers from export files")
    rank.add_argument("--out", required=True, help="folder for the rows and result lines of each task")
    rank.add_argument("--titles", nargs="+", default=[], help="tab-separated catalog dumps")
    rank.add_argument("--word-lists", help="Parquet table of word lists, needed with --titles")
    rank.add_argument("--retail", nargs="+", default=[], help="one CSV file or folder per year")
    rank.add_argument("--papers", nargs="+", default=[], help="JSON Lines files")
    rank.add_argument("--title-types", nargs="+", default=MOVIES_AND_SHORTS, help="for the keyword ranking")
    rank.add_argument("--genre-types", nargs="+", default=SHORTS, help="for the keyword ranking per genre")
    rank.add_argument("--keywords", type=int, default=50)
    rank.add_argument("--genre-keywords", type=int, default=15)
    rank.add_argument("--customers", type=int, default=10)
    rank.add_argument("--query-id", help="paper to start from; default: the smallest id")
    rank.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(QUERIES)))
        return 0
    from loomwork.session import build_session

    spark = build_session(args.master)
    if args.command == "rank":
        words = spark.read.parquet(args.word_lists) if args.word_lists else None
        ranked = rankings.rankings_from_files(
            spark, args.out, args.titles, words, args.retail, args.papers, args.title_types, args.genre_types,
            args.keywords, args.genre_keywords, args.customers, args.query_id,
        )
        ranked.orderBy("task", "grp", "rank").show(1000, truncate=60)
        return 0
    result = QUERIES[args.name](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
