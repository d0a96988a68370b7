"""The words that a question may use. Patterns apply to lower-case words without accents."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import array_join, lower, regexp_replace, translate

from balcao.functions.text import words
from balcao.plans import scoreboard

PROFIT = r"lucr\w+|marge[mn]s?|custos?|rentab\w+|prejuizos?"
RELATIVE_DATE = (
    r"hoje|ontem|anteontem|amanha|recente\w*|[nd]?es[st][ae] (semana|mes|ano|trimestre)"
    r"|\w+ passad[ao]|(semana|mes|ano) (atual|anterior|que vem)"
    r"|(ultim[ao]s?|proxim[ao]s?|ha) (\d+ |uma? |algu\w+ |pouc\w+ )?"
    r"(dias?|semanas?|mes|meses|horas?|anos?|trimestres?)"
    r"|(dias?|semanas?|mes|meses|anos?) atras"
)
WHOLE_PERIOD = r"ate (agora|o momento)|[nd]o (mes|periodo)(?! de)( todo| inteiro)?"
MONTHS = (
    *("janeiro", "fevereiro", "marco", "abril", "maio", "junho"),
    *("julho", "agosto", "setembro", "outubro", "novembro", "dezembro"),
)
LOOSE_DATE = "|".join([*MONTHS, r"natal|ano novo|feriados?|\d+(_\d+)+"])
# Words that make the date after them start or end a period, and whether they include that date.
PERIOD_STARTS = {r"desde|a partir d[eo]": True, r"depois d[eo]|apos": False}
PERIOD_ENDS = {r"ate": True, r"antes d[eo]": False}

# The columns to group or list by, under the nouns that name them. Longer nouns come first.
NOUNS = {
    "dia_semana": r"dias? da semana",
    "faixa_preco": r"faixas?( de precos?)?",
    "classificacao_preco": r"(posicao|posicoes|classes?|classificacao) de precos?|classificacao",
    "segmento_cliente": r"(segmentos?|perfil|perfis)( de clientes?)?",
    "hora": r"(horas?|horarios?)( do dia)?",
    "data": r"datas?|dias?|diari[ao]s?",
    "canal_venda": r"(canal|canais)( de vendas?)?",
    "regiao": r"regiao|regioes",
    "estado": r"estados?|ufs?",
    "categoria": r"categorias?",
    "marca": r"marcas?",
    "severidade": r"severidades?|gravidades?",
    "tabela": r"tabelas?",
    "regra": r"regras?",
    "id_produto": r"produtos?",
    "id_cliente": r"clientes?",
}

_MARKET = r"(d?a media (d?o mercado|dos concorrentes|da concorrencia)|d?o mercado)"
_ALL_COMPETITORS = r"que todos( os concorrentes)?"
# Values to filter on, longer wordings first. Other names come from the data.
VALUES = {
    "lado_do_mercado": {
        "acima": rf"mais car[oa]s? (do )?que ({_MARKET}|a media)|acima {_MARKET}",
        "abaixo": rf"mais barat[oa]s? (do )?que ({_MARKET}|a media)|abaixo {_MARKET}",
    },
    "classificacao_preco": {
        "MAIS_CARO_QUE_TODOS": rf"mais car[oa]s? (do )?{_ALL_COMPETITORS}",
        "ACIMA_DA_MEDIA": r"acima da media",
        "NA_MEDIA": r"na media( do mercado| dos concorrentes)?",
        "ABAIXO_DA_MEDIA": r"abaixo da media",
        "MAIS_BARATO_QUE_TODOS": rf"mais barat[oa]s? (do )?{_ALL_COMPETITORS}",
    },
    "possui_preco_suspeito": {
        "true": r"(precos? )?(de concorrentes? )?suspeit[oa]s?|(precos? )?a confirmar",
        "false": r"(precos? )?confirmados?",
    },
    "canal_venda": {
        "ecommerce": r"e ?commerce|(lojas? )?(online|virtual)|site",
        "loja_fisica": r"lojas?( fisicas?)?",
    },
    "segmento_cliente": {
        "VIP": r"vips?",
        "TOP_TIER": r"top tier",
        "REGULAR": r"regular(es)?",
    },
    "faixa_preco": {
        "PREMIUM": r"premium",
        "MEDIO": r"faixa (de preco )?medi[ao]|(?<=produtos )medios?",
        "BASICO": r"basic[oa]s?",
    },
    "dia_semana": {
        "Domingo": r"domingos?",
        "Segunda": r"segundas?( feiras?)?(?! m[ae]\w+or)",
        "Terça": r"tercas?( feiras?)?",
        "Quarta": r"quartas?( feiras?)?(?! m[ae]\w+or)",
        "Quinta": r"quintas?( feiras?)?(?! m[ae]\w+or)",
        "Sexta": r"sextas?( feiras?)?(?! m[ae]\w+or)",
        "Sábado": r"sabados?",
    },
    "regiao": {
        "Norte": r"norte",
        "Nordeste": r"nordeste",
        "Centro-Oeste": r"centro oeste",
        "Sudeste": r"sudeste",
        "Sul": r"sul",
    },
    "severidade": {
        scoreboard.ALERT: r"alertas?",
        scoreboard.INFORMATIVE: r"informativ[oa]s?",
        scoreboard.CORRECTED: r"corrigid[oa]s?",
    },
    "tabela": {
        f"silver.{name}": rf"(silver|tabela( de)?) {name.replace('_', ' ')}"
        for name in ("vendas", "produtos", "clientes", "preco_competidores")
    },
}
# Phrases that stand for several values.
SHORTHANDS = {
    r"fi(m|ns|nal|nais) de semana": "sabado ou domingo",
    r"dias? ute?i[ls]": "segunda ou terca ou quarta ou quinta ou sexta",
}

# Rows of the scoreboard: their wording, and what each of them counts.
QUALITY_ISSUES = {
    scoreboard.UNREGISTERED_PRODUCT_SALE: (
        r"((?<=produto )|(?<=produtos ))(nao cadastrados?|sem cadastro)",
        "vendas",
    ),
    scoreboard.SALE_BEFORE_CREATION: (
        r"(antes d[oa]|anterior(es)? ao?) (cadastro|criacao)",
        "vendas",
    ),
    scoreboard.SUSPECT_QUOTE: (
        r"quantos precos (de concorrentes? )?(sao )?suspeitos",
        "precos",
    ),
    scoreboard.LOW_COMPETITOR_COVERAGE: (
        r"(monitorados? em )?(menos de {competitors}|poucos) concorrentes",
        "produtos",
    ),
    scoreboard.BRAND_MISMATCH: (
        r"marca (diferente|divergente|errada)( da que o nome cita| da citada no nome| do nome)?",
        "produtos",
    ),
    scoreboard.DUPLICATE_PRODUCT_NAME: (
        r"nomes? (igual|iguais|repetidos?)( ao de outro)?|mesmo nome",
        "produtos",
    ),
    scoreboard.NAME_WITH_HONORIFIC: (r"pronomes? de tratamento( no nome)?", "clientes"),
}
QUALITY = r"(segundo o )?placar|qualidade|problemas?|erros?|afet\w+|verificad[ao]s?"

# The figures that a question may ask for.
_HOW_MANY = r"(quant[oa]s|(numero|quantidade|total) de)"
METRICS = {
    "ticket": r"(tickets?|tiquetes?)( medios?)?|valor medio( (por|das?) (venda|compra)s?)?",
    "por_dia": r"((receita|faturamento) )?medi[ao] (por dia|diari[ao])",
    "itens": rf"({_HOW_MANY} )?(itens|unidades)|quantidades? vendidas?",
    "vendas": r"(quantas|(numero|quantidade) de) (vendas|compras)|(?<=mais )(vendas|compras)"
    r"|(?<=menos )(vendas|compras)",
    "compradores": rf"({_HOW_MANY} )?(compradores|clientes (unicos|distintos|diferentes))",
    "clientes": rf"{_HOW_MANY} clientes|(?<=mais )clientes|(?<=menos )clientes",
    "produtos": rf"{_HOW_MANY} produtos( distintos| diferentes)?|(?<=mais )produtos"
    r"|(?<=menos )produtos",
    "regras": rf"{_HOW_MANY} (regras|problemas)",
    "linhas": rf"({_HOW_MANY} )?(linhas|casos)",
    "receita": r"receitas?|faturamento",
}
SALES = r"vend(as?|e|em|eu|emos|eram|id[oa]s?)|fatur(a|am|ou|amos|aram)|compras?|compram|gast\w+"
BUYING = (
    r"(?<!mais )(?<!menos )compr(am|ou|aram)(?! mais| menos)|(fez|fizeram|tem) compras"
)
# In "a receita dos clientes que compraram X", X picks the customers and not the sales to add up.
WHO_BOUGHT = r"(que|quem) (ja )?compr(ou|aram)(?! mais| menos)"
NO_SALES = {
    "id_cliente": r"(nao|nunca) (compr(a|am|ou|aram)|f(ez|izeram) (nenhuma )?compras?)( nada)?"
    r"|sem (nenhuma )?compras?",
    "id_produto": r"(nao|nunca) (vend(e|em|eu|eram)|(foi|foram) vendidos?)( nada)?"
    r"|sem (nenhuma )?vendas?",
}
# Known words that together ask for something else: single sales, or sales against their mean.
MISLEADING = (
    r"(maior|menor|melhor|pior)(es)? (venda|compra)s?"
    rf"|(receita|faturamento|{SALES})( \w+)? (acima da|abaixo da|na) media"
)
SHARE = r"representam?|participacao|percentual|porcentagem"

RANK_DESCENDING = r"mais|maior(es)?|melhor(es)?|top|principa(l|is)|preferid[oa]s?"
RANK_ASCENDING = r"menos|menor(es)?|pior(es)?"
BEST_SELLING = (
    r"(que )?mais (vend|fatur|gast|compr)\w+|(de|com) maior (receita|faturamento)"
)
NEGATION = r"nao( (esta|estao|tem|ficam?|moram?|pertencem?))?|fora|exceto|excluindo|tirando|sem"

# Words that ask for a list, and the small words that may stand between them and its noun.
LISTING = r"qual|quais|que|quem|liste|listar|lista|mostre|mostrar|exiba|ranking"
LINKING_WORDS = (
    r"[oa]s?|aos?|[dn][oa]s?|de|em|com|para|e|sao|foi|foram|noss[oa]s?|todos|todas"
)
# Words that never change what is asked.
STOP_WORDS = (
    rf"{LISTING}|{LINKING_WORDS}|por|cada|pel[oa]s?|entre|quant[oa]|me|ja|ainda|como|total"
    r"|ha|tem|temos|tivemos|teve|tiveram|houve|existem|esta|estao|estamos|ficam?|geram?|gerou"
    r"|fizemos|fez|fizeram|feitas?|favor|diga|brut[ao]"
    r"|dados|devemos|conferir"
)

# Number words and their values.
_NUMBERS = {
    **dict(
        zip("um dois tres quatro cinco seis sete oito nove dez".split(), range(1, 11))
    ),
    **dict(
        zip(
            "onze doze treze quatorze quinze dezesseis dezessete".split(), range(11, 18)
        )
    ),
    **{"uma": 1, "duas": 2, "catorze": 14, "dezoito": 18, "dezenove": 19},
    **dict(
        zip(
            "vinte trinta quarenta cinquenta sessenta setenta".split(),
            range(20, 80, 10),
        )
    ),
    **{
        "oitenta": 80,
        "noventa": 90,
        "cem": 100,
        "cento": 100,
        "duzentos": 200,
        "trezentos": 300,
    },
    **{"quatrocentos": 400, "quinhentos": 500, "seiscentos": 600, "setecentos": 700},
    **{"oitocentos": 800, "novecentos": 900, "mil": 1000},
}
_NUMBER_WORD = rf"(?:{'|'.join(_NUMBERS)})\b"

_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ_"
_UNACCENTED = "aaaaaeeeeiiiiooooouuuucn "


def plain(text: str) -> str:
    """The words of a text in lower case and without accents, separated by single spaces."""
    unmarked = "".join(char for char in text.lower() if not unicodedata.combining(char))
    return " ".join(
        re.findall(r"\w+", unmarked.translate(str.maketrans(_ACCENTED, _UNACCENTED)))
    )


def normalize_text_column(text: Column) -> Column:
    """`plain` for a column."""
    unmarked = regexp_replace(lower(text), r"\p{M}", "")
    return array_join(words(translate(unmarked, _ACCENTED, _UNACCENTED)), " ")


def number_words_to_digits(text: str) -> str:
    """Plain words in which numbers such as "vinte e cinco" are written in digits."""

    def digits(match: re.Match) -> str:
        number = 0
        for value in filter(None, map(_NUMBERS.get, match[0].split())):
            number = max(number, 1) * value if value == 1000 else number + value
        # Alone, "um" and "uma" are articles.
        return match[0] if number == 1 else str(number)

    return re.sub(rf"\b{_NUMBER_WORD}(?:(?: e)? {_NUMBER_WORD})*", digits, text)
