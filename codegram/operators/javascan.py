"""Find method declarations in one Java source file, without a grammar.

The scanner lexes the file (comments, string, text-block and character
literals are skipped as units, so braces inside them never count), then
walks the tokens with a stack of open braces.  Each ``{`` is classified as a
type body (class, interface, enum, record, annotation type, anonymous class
or enum constant body) or a block.  At member level of a type body, a
member whose header has a return type, a name and a parenthesised parameter
list followed by ``{`` or ``;`` is a method; constructors (no return type),
fields, initializers and annotation-type elements are not.

Spans:

* ``whole`` -- whole lines from the method's first annotation or modifier
  through its closing brace (or the ``;`` of an abstract method).
* ``lines`` -- whole lines from the line of the return type (annotations and
  modifiers on earlier lines are not included) through the line after the
  start of the body's last top-level statement; an empty or absent body runs
  to the end of the file.

A line ends at LF, CR LF or a lone CR, and nowhere else.

A file is rejected, with a reason, when a comment or literal is unterminated,
brackets do not balance, or no type is declared.
"""

from __future__ import annotations

import bisect
import re

MODIFIERS = frozenset(
    "public private protected static final abstract native synchronized transient volatile strictfp default "
    "sealed non-sealed".split()
)
TYPE_KEYWORDS = frozenset(("class", "interface", "enum", "record"))
CONTINUATIONS = frozenset(("else", "catch", "finally"))

_TOKEN = re.compile(
    r"""
    (?P<ws>\s+)
  | (?P<line_comment>//[^\r\n]*)
  | (?P<block_comment>/\*.*?\*/)
  | (?P<open_comment>/\*)
  | (?P<text_block>\"\"\"(?:[^\\]|\\.)*?\"\"\")
  | (?P<string>"(?:[^"\\\r\n]|\\.)*")
  | (?P<char>'(?:[^'\\\r\n]|\\.)+')
  | (?P<open_string>["'])
  | (?P<ident>(?:non-sealed\b)|[^\W\d][\w$]*|\$[\w$]*)
  | (?P<number>\.?\d[\w.]*)
  | (?P<op>\S)
    """,
    re.VERBOSE | re.DOTALL,
)

_LINE_END = re.compile(r"\r\n|\r|\n")


class Rejected(Exception):
    pass


def lex(source: str) -> list[tuple[str, str, int]]:
    """(kind, text, line) tokens; lines are 1-based."""
    newlines = [m.start() for m in _LINE_END.finditer(source)]
    tokens = []
    for m in _TOKEN.finditer(source):
        kind = m.lastgroup
        if kind in ("ws", "line_comment", "block_comment"):
            continue
        if kind == "open_comment":
            raise Rejected("unterminated comment")
        if kind == "open_string":
            raise Rejected("unterminated literal")
        line = bisect.bisect_left(newlines, m.start()) + 1
        tokens.append((kind, m.group(), line))
    return tokens


def _check_balance(tokens):
    pairs = {")": "(", "]": "[", "}": "{"}
    stack = []
    for _, t, _ in tokens:
        if t in "([{" and len(t) == 1:
            stack.append(t)
        elif t in pairs:
            if not stack or stack[-1] != pairs[t]:
                raise Rejected("unbalanced brackets")
            stack.pop()
    if stack:
        raise Rejected("unbalanced brackets")


def _strip_header(header):
    """Drop leading annotations and modifiers from a member header (list of tokens)."""
    i = 0
    while i < len(header):
        kind, t, _ = header[i]
        if t == "@" and i + 1 < len(header) and header[i + 1][1] != "interface":
            i += 2
            while i + 1 < len(header) and header[i][1] == "." and header[i + 1][0] == "ident":
                i += 2
            if i < len(header) and header[i][1] == "(":
                depth = 0
                while i < len(header):
                    if header[i][1] == "(":
                        depth += 1
                    elif header[i][1] == ")":
                        depth -= 1
                        if depth == 0:
                            i += 1
                            break
                    i += 1
            continue
        if kind == "ident" and t in MODIFIERS:
            i += 1
            continue
        break
    return header[i:]


def _method_name(core):
    """Name of a method declared by ``core`` (header without modifiers), else None."""
    if not core:
        return None
    depth = 0
    paren = None
    for j, (_, t, _) in enumerate(core):
        if t == "<":
            depth += 1
        elif t == ">":
            depth -= 1
        elif t in ("=", "{"):
            return None
        elif t == "(" and depth <= 0:
            paren = j
            break
    if paren is None or paren == 0:
        return None
    kind, name, _ = core[paren - 1]
    if kind != "ident" or name in TYPE_KEYWORDS or name == "new":
        return None
    before = core[: paren - 1]
    if before and before[0][1] == "<":
        end = 0
        depth = 0
        for j, (_, t, _) in enumerate(before):
            if t == "<":
                depth += 1
            elif t == ">":
                depth -= 1
                if depth == 0:
                    end = j
                    break
        before = before[end + 1 :]
    if not before:
        return None
    return name


def find_methods(source: str):
    """List of (name, first_line, type_line, last_statement_line or None, end_line), or raise Rejected."""
    tokens = lex(source)
    _check_balance(tokens)
    if not any(t[1] in TYPE_KEYWORDS or t[1] == "interface" for t in tokens):
        raise Rejected("no type declaration")
    methods = []
    n = len(tokens)

    def type_body(i, enum=False, annotation=False):
        """Scan members from i (just after '{') to the matching '}'; return index of '}'."""
        header = []
        in_constants = enum
        while i < n:
            kind, t, line = tokens[i]
            if t == "}":
                return i
            if in_constants:
                if t == ";":
                    in_constants = False
                    header = []
                    i += 1
                    continue
                if t == "(":
                    i = arguments(i) + 1
                    continue
                if t == "{":
                    i = type_body(i + 1) + 1
                    continue
                i += 1
                continue
            if t == ";":
                core = _strip_header(header)
                name = None if annotation else _method_name(core)
                if name:
                    methods.append((name, header[0][2], core[0][2], None, line))
                header = []
                i += 1
                continue
            if t == "{":
                core = _strip_header(header)
                words = [x[1] for x in core]
                if not core:
                    i = block(i + 1, []) + 1
                elif words[0] in TYPE_KEYWORDS or (words[0] == "@" and len(words) > 1 and words[1] == "interface"):
                    is_enum = words[0] == "enum"
                    is_annotation = words[0] == "@"
                    i = type_body(i + 1, enum=is_enum, annotation=is_annotation) + 1
                elif not annotation and _method_name(core):
                    starts = []
                    close = block(i + 1, starts, top=True)
                    last = starts[-1] if starts else None
                    methods.append((_method_name(core), header[0][2], core[0][2], last, tokens[close][2]))
                    i = close + 1
                elif any(x[1] == "=" for x in core):
                    i = initializer(i)
                    continue
                else:
                    i = block(i + 1, []) + 1
                header = []
                continue
            if t == "(":
                j = arguments(i)
                header.extend(tokens[i : j + 1])
                i = j + 1
                continue
            header.append(tokens[i])
            i += 1
        raise Rejected("unbalanced brackets")

    def arguments(i):
        """Scan from '(' to its ')', anonymous class bodies included; return the index of ')'."""
        depth = 0
        while i < n:
            t = tokens[i][1]
            if t == "{":
                i = initializer(i)
                continue
            depth += (t == "(") - (t == ")")
            if not depth:
                return i
            i += 1
        raise Rejected("unbalanced brackets")

    def initializer(i):
        """A '{' inside a field initializer: anonymous class body or array initializer."""
        prev = tokens[i - 1][1] if i > 0 else ""
        if prev == ")" and _is_new_call(i - 1):
            return type_body(i + 1) + 1
        return block(i + 1, []) + 1

    def _is_new_call(close_idx):
        depth = 0
        for j in range(close_idx, -1, -1):
            t = tokens[j][1]
            if t == ")":
                depth += 1
            elif t == "(":
                depth -= 1
                if depth == 0:
                    k = j - 1
                    angle = 0
                    while k >= 0:
                        tk = tokens[k][1]
                        if tk == ">":
                            angle += 1
                        elif tk == "<":
                            angle -= 1
                        elif angle == 0 and tk == "new":
                            return True
                        elif angle == 0 and not (tokens[k][0] == "ident" or tk in (".", "@")):
                            return False
                        k -= 1
                    return False
        return False

    def block(i, starts, top=False):
        """Scan a block from i (just after '{'); record statement-start lines if top."""
        expect_start = True
        paren = 0
        after_do = []
        while i < n:
            kind, t, line = tokens[i]
            if t == "}" and paren == 0:
                return i
            if top and expect_start and paren == 0 and t not in (";",):
                if not (t in CONTINUATIONS or (t == "while" and after_do and after_do[-1])):
                    starts.append(line)
                    after_do.append(t == "do")
                elif t == "while" and after_do:
                    after_do[-1] = False
                expect_start = False
            if t == "(":
                paren += 1
            elif t == ")":
                paren -= 1
            elif t == ";" and paren == 0:
                expect_start = True
            elif t == "{":
                prev = tokens[i - 1][1] if i > 0 else ""
                if prev == ")" and _is_new_call(i - 1):
                    i = type_body(i + 1) + 1
                    continue
                words_back = _recent_type_keyword(i)
                if words_back:
                    i = type_body(i + 1, enum=words_back == "enum") + 1
                    if paren == 0:
                        expect_start = True
                    continue
                close = block(i + 1, [])
                i = close + 1
                if paren == 0:
                    nxt = tokens[i][1] if i < n else ""
                    if nxt not in (";", ")", ",", ".", "]") and not nxt.startswith(("=", "+", "-", "*", "/")):
                        expect_start = True
                continue
            i += 1
        raise Rejected("unbalanced brackets")

    def _recent_type_keyword(brace_idx):
        """'class'/'interface'/'enum'/'record' when the brace opens a local type body."""
        for j in range(brace_idx - 1, -1, -1):
            kind, t, _ = tokens[j]
            if t in (";", "{", "}", "=", "(", ")", "->", "return"):
                return None
            if t in TYPE_KEYWORDS and (j == 0 or tokens[j - 1][1] != "."):
                return t
        return None

    i = 0
    while i < n:
        t = tokens[i][1]
        if t == "{":
            core = []
            j = i - 1
            while j >= 0 and tokens[j][1] not in (";", "}", "{"):
                core.insert(0, tokens[j])
                j -= 1
            words = [x[1] for x in _strip_header(core)]
            is_enum = bool(words) and words[0] == "enum"
            is_annotation = len(words) > 1 and words[0] == "@" and words[1] == "interface"
            i = type_body(i + 1, enum=is_enum, annotation=is_annotation) + 1
            continue
        i += 1
    return methods


def method_spans(source: str, span: str = "whole"):
    """List of (method_ord, name, code) for one file, in declaration order."""
    if span not in ("whole", "lines"):
        raise ValueError("span must be 'whole' or 'lines'")
    found = find_methods(source)
    lines = _LINE_END.split(source)
    out = []
    for ord_, (name, first, type_line, last_stmt, end) in enumerate(sorted(found, key=lambda m: m[2])):
        if span == "whole":
            code = lines[first - 1 : end]
        else:
            code = lines[type_line - 1 : last_stmt + 1 if last_stmt else None]
        out.append((ord_, name, "\n".join(code)))
    return out
