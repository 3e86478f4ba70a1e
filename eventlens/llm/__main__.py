"""`python -m eventlens.llm QUERY --data FOLDER --output FOLDER`"""

from eventlens.llm import queries
from eventlens.llm.command import run_from_command_line

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.deduplicated_lines,
        queries.repeated_passages,
        queries.near_duplicate_classes,
        queries.embedding_duplicates,
        queries.source_mix,
        queries.chat_examples,
        queries.document_tokens,
    )
}

if __name__ == "__main__":
    run_from_command_line(QUERIES)
