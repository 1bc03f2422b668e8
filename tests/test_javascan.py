"""Method boundaries found by the Java scanner on sources written here."""

import pytest

from codegram.operators.javascan import Rejected, method_spans

SOURCE = """package p;

import java.util.List;

public class Shop {
    private int total;

    Shop() { total = 0; }

    @Override
    public String toString() {
        String s = "{ not a brace";
        return s;
    }

    public <T extends Comparable<T>> List<T> sort(List<T> xs,
                                                   int k) throws Exception {
        Runnable r = new Runnable() {
            public void run() {
                total++;
            }
        };
        if (k > 0) {
            r.run();
        } else {
            // '}' in a comment
        }
    }

    abstract int size();

    void empty() {
    }

    enum Kind {
        A { int code() { return 1; } },
        B;
        int code() { return 0; }
    }

    @interface Tag {
        int value() default 1;
    }
}
"""


def test_methods_found_in_order():
    names = [name for _, name, _ in method_spans(SOURCE)]
    assert names == ["toString", "sort", "run", "size", "empty", "code", "code"]


def test_line_span_runs_one_line_past_last_statement():
    spans = {name: code for _, name, code in method_spans(SOURCE, span="lines")[:2]}
    assert spans["toString"].splitlines()[0] == "    public String toString() {"
    assert spans["toString"].splitlines()[-1] == "    }"
    lines = spans["sort"].splitlines()
    assert lines[0].strip().startswith("public <T extends")
    assert lines[-2].strip() == "if (k > 0) {"
    assert lines[-1].strip() == "r.run();"


def test_whole_span_runs_from_annotation_to_closing_brace():
    spans = {name: code for _, name, code in method_spans(SOURCE, span="whole")}
    assert spans["sort"].splitlines()[-1] == "    }"
    assert spans["empty"] == "    void empty() {\n    }"
    assert spans["toString"].splitlines()[0] == "    @Override"


def test_empty_and_abstract_bodies_run_to_end_of_file():
    spans = dict((name, code) for _, name, code in method_spans(SOURCE, span="lines") if name in ("size", "empty"))
    assert spans["empty"].endswith("}\n}") or spans["empty"].splitlines()[-1] == "}"
    assert spans["size"].splitlines()[-1] == "}"


@pytest.mark.parametrize(
    "source",
    [
        "class A { void f() { if (x) { }",
        "class A { void f() { String s = \"open; } }",
        "class A { /* never closed void f() {} }",
        "void f() { }",
    ],
)
def test_rejected_files(source):
    with pytest.raises(Rejected):
        method_spans(source)


def test_methods_of_anonymous_classes_in_arguments():
    source = """class A {
    C c = wrap(1, new C() {
        int cmp() { return 1; }
    });
    enum E { X(new C() { int two() { return 2; } }) }
    @Names({"a", "b"}) void last(int x) { }
}"""
    assert [(name, code.strip()) for _, name, code in method_spans(source)] == [
        ("cmp", "int cmp() { return 1; }"),
        ("two", "enum E { X(new C() { int two() { return 2; } }) }"),
        ("last", '@Names({"a", "b"}) void last(int x) { }'),
    ]


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_line_ends_are_counted_one_way(end):
    source = end.join(["class A {", "  // form feed \f and \u2028 end no line", "  int one() {", "    return 1;", "  }", "}"])
    assert method_spans(source) == [(0, "one", "  int one() {\n    return 1;\n  }")]
