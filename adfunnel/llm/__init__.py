"""Operations for building language-model training corpora, as Spark jobs over documents, pages and vectors."""
