"""Texts made up for the tests: null, empty, white space only, ties, other scripts, marks of tokenizers."""

TEXTS = [
    None, "", " \n\t ", "one", "One  two", "one two", "a b a b a b a b", "x\n\nx\n x\nx", "É ÜBER ΣΑΣ İ 한국어", "<|endoftext|> it's #1 | $5",
    "word " * 400, " ".join(f"w{i % 97}" for i in range(900)), "y" * 3000, "line one\nline one\nline two\n", "tail space ", "nul nb sep",
    "a ▁ mark", "<s> and </s> <unk>", " lead", "CAPITALS ONLY HERE", "tab\tand\x0bother\x0cgaps\r\nhere", "𝒳 é é ﬁ", "a\x00b",
]
